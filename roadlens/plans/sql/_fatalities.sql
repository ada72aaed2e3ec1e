(SELECT Year, State, CAST(coalesce(sum(Deaths), 0) AS BIGINT) AS Fatals
 FROM {{crash_facts}} f WHERE Year IS NOT NULL GROUP BY Year, State)
