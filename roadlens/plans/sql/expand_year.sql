-- Crash years expanded.
SELECT ST_CASE, YEAR, CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS expanded FROM crash WHERE STATE <> 'STATE'
