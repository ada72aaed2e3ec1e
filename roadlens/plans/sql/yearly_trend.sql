-- Crash rows and deaths per year.
SELECT Year, count(*) AS crashes, CAST(sum(Deaths) AS BIGINT) AS Fatals
FROM {{crash_facts}} f
WHERE Year IS NOT NULL
GROUP BY Year
