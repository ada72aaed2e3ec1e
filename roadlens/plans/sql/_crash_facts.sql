(
  SELECT c.* RENAME (YEAR AS YEAR_RAW, STATE AS STATE_CODE),
         TRY_CAST(CASE WHEN length(c.YEAR) < 4 THEN '19' || c.YEAR ELSE c.YEAR END AS INTEGER) AS Year,
         coalesce(sn.name, 'Unknown') AS State,
         CASE WHEN regexp_full_match(trim(c.FATALS), '[+-]?[0-9]+') THEN TRY_CAST(c.FATALS AS INTEGER) END AS Deaths
  FROM crash c
  LEFT JOIN {{state_names}} AS sn(code, name) ON c.STATE = sn.code
  WHERE c.STATE <> 'STATE'
)
