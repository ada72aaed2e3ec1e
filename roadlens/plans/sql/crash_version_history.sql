-- Runs of equal content per crash, taken by load time.
WITH loads AS (
  SELECT c.*, TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER) AS crash_year
  FROM crash c WHERE STATE <> 'STATE'
  QUALIFY row_number() OVER (PARTITION BY ST_CASE, crash_year, LOADED_AT ORDER BY SOURCE_FILE DESC, YEAR DESC NULLS LAST) = 1
), packed AS (
  SELECT ST_CASE, crash_year, LOADED_AT, SOURCE_FILE, FATALS, DRUNK_DR,
         list_value(*COLUMNS(* EXCLUDE (LOADED_AT, SOURCE_FILE, crash_year)))::VARCHAR AS content
  FROM loads
), opened AS (
  SELECT * FROM packed
  QUALIFY content IS DISTINCT FROM lag(content) OVER (PARTITION BY ST_CASE, crash_year ORDER BY LOADED_AT)
)
SELECT ST_CASE, crash_year, CAST(row_number() OVER w AS INTEGER) AS version, LOADED_AT AS valid_from,
       lead(LOADED_AT) OVER w AS valid_to, FATALS, DRUNK_DR, SOURCE_FILE
FROM opened WINDOW w AS (PARTITION BY ST_CASE, crash_year ORDER BY LOADED_AT)
