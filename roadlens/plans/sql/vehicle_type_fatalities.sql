-- Vehicle rows and deaths in them per year and vehicle type.
SELECT yr AS Year, Vehicle_Type, count(*) AS vehicles, CAST(coalesce(sum({{int|DEATHS}}), 0) AS BIGINT) AS deaths
FROM {{typed_vehicles|crash_vehicle}} GROUP BY ALL
