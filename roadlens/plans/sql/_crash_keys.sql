(SELECT DISTINCT ST_CASE, TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER) AS year
 FROM crash WHERE STATE <> 'STATE')
