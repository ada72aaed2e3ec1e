-- Crashes of exactly two vehicles, numbered within the crash and joined to each other.
WITH v AS (
  SELECT *, row_number() OVER (PARTITION BY ST_CASE, yr) AS place, count(*) OVER (PARTITION BY ST_CASE, yr) AS n
  FROM {{typed_vehicles|(SELECT DISTINCT * FROM crash_vehicle)}}
)
SELECT a.Vehicle_Type, b.Vehicle_Type AS Other_Type, count(*) AS vehicles, CAST(coalesce(sum({{int|a.DEATHS}}), 0) AS BIGINT) AS deaths
FROM v a JOIN v b ON a.ST_CASE = b.ST_CASE AND a.yr IS NOT DISTINCT FROM b.yr AND a.place <> b.place
WHERE a.n = 2 GROUP BY ALL
