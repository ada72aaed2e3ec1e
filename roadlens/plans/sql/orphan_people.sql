-- Person rows without a crash of equal (ST_CASE, year).
SELECT p.ST_CASE, p.yr AS year, p.VEH_NO, p.PER_NO, p.SOURCE_FILE
FROM (SELECT *, coalesce(TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER),
                         TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER)) AS yr
      FROM crash_person WHERE AGE IS DISTINCT FROM 'AGE') p
WHERE NOT EXISTS (SELECT 1 FROM {{crash_keys}} k WHERE k.ST_CASE = p.ST_CASE AND k.year = p.yr)
