-- Current crash deaths against deaths summed over its distinct vehicle rows.
SELECT c.ST_CASE, c.crash_year, TRY_CAST(c.FATALS AS INTEGER) AS fatals, v.vehicle_deaths,
       coalesce(TRY_CAST(c.FATALS AS INTEGER) <> v.vehicle_deaths, TRUE) AS differs
FROM {{current}} c
JOIN (
  SELECT ST_CASE, yr, CAST(sum(TRY_CAST(DEATHS AS INTEGER)) AS BIGINT) AS vehicle_deaths FROM (
    SELECT DISTINCT *, coalesce(TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER),
                                TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER)) AS yr
    FROM crash_vehicle WHERE ST_CASE IS DISTINCT FROM 'ST_CASE') d
  GROUP BY ST_CASE, yr
) v ON v.ST_CASE = c.ST_CASE AND v.yr = c.crash_year
