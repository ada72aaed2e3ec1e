-- Vehicle rows without a crash of equal (ST_CASE, year).
SELECT v.ST_CASE, v.yr AS year, v.VEH_NO, v.SOURCE_FILE
FROM (SELECT *, coalesce(TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER),
                         TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER)) AS yr
      FROM crash_vehicle WHERE ST_CASE IS DISTINCT FROM 'ST_CASE') v
WHERE NOT EXISTS (SELECT 1 FROM {{crash_keys}} k WHERE k.ST_CASE = v.ST_CASE AND k.year = v.yr)
