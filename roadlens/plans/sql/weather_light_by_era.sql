-- Crashes and deaths by decade, weather and light condition.
SELECT CAST(Year - Year % 10 AS INTEGER) AS decade, Weather_Conditions, Light_Conditions, count(*) AS crashes,
       CAST(sum(Fatals) AS BIGINT) AS Fatals
FROM {{accident_rows}} a GROUP BY 1, 2, 3
