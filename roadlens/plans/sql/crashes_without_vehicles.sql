-- Crash rows with no vehicle row, per state and year.
SELECT State, Year, count(*) AS crashes
FROM {{crash_facts}} f
WHERE NOT EXISTS (
  SELECT 1 FROM crash_vehicle v
  WHERE v.ST_CASE IS DISTINCT FROM 'ST_CASE' AND v.ST_CASE = f.ST_CASE
    AND coalesce(TRY_CAST(CASE WHEN length(v.YEAR) < 4 THEN '19' || v.YEAR ELSE v.YEAR END AS INTEGER),
                 TRY_CAST(regexp_extract(v.SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER)) = f.Year)
GROUP BY State, Year
