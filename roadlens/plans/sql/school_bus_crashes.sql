-- School-bus crashes and deaths per state and year.
SELECT State, Year, count(*) AS crashes, CAST(sum(Deaths) AS BIGINT) AS Fatals
FROM {{crash_facts}} f
WHERE SCH_BUS = '1'
GROUP BY State, Year
