-- Vehicles and deaths by travel-speed band and file year.
SELECT file_year AS year,
  CASE WHEN s BETWEEN 0 AND 29 THEN '0-29' WHEN s BETWEEN 30 AND 49 THEN '30-49' WHEN s BETWEEN 50 AND 69 THEN '50-69'
       WHEN s BETWEEN 70 AND 96 THEN '70+' WHEN s = 97 AND file_year <= 2008 THEN '70+'
       WHEN s BETWEEN 97 AND 151 AND file_year >= 2009 THEN '70+' WHEN s = 997 THEN '70+' ELSE 'unknown' END AS band,
  count(*) AS vehicles, CAST(sum(DEATHS) AS BIGINT) AS deaths
FROM (SELECT v.*, {{int|raw_speed}} AS s FROM {{vehicles}} v) t
GROUP BY 1, 2
