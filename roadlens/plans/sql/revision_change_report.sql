-- Crashes with two or more distinct rows, first and latest deaths.
WITH d AS (
  SELECT DISTINCT c.*, TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER) AS crash_year
  FROM crash c WHERE STATE <> 'STATE'
), r AS (
  SELECT *, row_number() OVER (PARTITION BY ST_CASE, crash_year ORDER BY LOADED_AT ASC, SOURCE_FILE DESC, FATALS DESC NULLS LAST) AS first_rn,
            row_number() OVER (PARTITION BY ST_CASE, crash_year ORDER BY LOADED_AT DESC, SOURCE_FILE DESC, FATALS DESC NULLS LAST) AS last_rn,
            count(*) OVER (PARTITION BY ST_CASE, crash_year) AS versions
  FROM d
)
SELECT ST_CASE, crash_year, versions, min(LOADED_AT) AS first_loaded, max(LOADED_AT) AS last_loaded,
       max(FATALS) FILTER (WHERE first_rn = 1) AS first_fatals, max(FATALS) FILTER (WHERE last_rn = 1) AS last_fatals
FROM r WHERE versions >= 2
GROUP BY ST_CASE, crash_year, versions
