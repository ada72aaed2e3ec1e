(SELECT * FROM (
  SELECT c.*, TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER) AS crash_year,
         row_number() OVER (PARTITION BY ST_CASE, TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER)
                            ORDER BY LOADED_AT DESC, SOURCE_FILE DESC) AS rn
  FROM crash c WHERE STATE <> 'STATE') t WHERE rn = 1)
