-- Crashes whose month and day form no real date, by year and reason.
SELECT Year, reason, count(*) AS crashes FROM (
  SELECT Year, CASE
      WHEN MONTH IS NULL OR DAY IS NULL THEN 'null_part'
      WHEN DAY = '99' OR MONTH = '99' THEN 'unknown'
      WHEN Year IS NOT NULL AND {{int|MONTH}} IS NOT NULL AND {{int|DAY}} IS NOT NULL
           AND TRY_CAST(printf('%04d-%02d-%02d', Year, {{int|MONTH}}, {{int|DAY}}) AS DATE) IS NULL THEN 'impossible'
    END AS reason
  FROM {{crash_facts}} f
) t WHERE reason IS NOT NULL GROUP BY 1, 2
