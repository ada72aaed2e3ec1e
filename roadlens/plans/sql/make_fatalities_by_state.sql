-- Crashes and deaths per state among crashes with a Ford (make code 12, all years).
SELECT State, count(*) AS crashes, CAST(sum(Deaths) AS BIGINT) AS Fatals
FROM {{crash_facts}} f
WHERE f.ST_CASE || substr(CASE WHEN length(f.YEAR_RAW) < 4 THEN '19' || f.YEAR_RAW ELSE f.YEAR_RAW END, 3, 2) IN (
  SELECT v.ST_CASE || substr(coalesce(v.YEAR, regexp_extract(v.SOURCE_FILE, '([0-9]{4})[^/]*$', 1)), 3, 2)
  FROM crash_vehicle v WHERE v.ST_CASE <> 'ST_CASE' AND v.MAKE = '12')
GROUP BY State
