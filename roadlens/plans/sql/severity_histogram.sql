-- Crashes by death count (10 = ten or more) per decade.
SELECT CAST(Year - Year % 10 AS INTEGER) AS decade,
       CAST(CASE WHEN Deaths > 9 THEN 10 ELSE Deaths END AS INTEGER) AS deaths,
       count(*) AS crashes
FROM {{crash_facts}} f
GROUP BY 1, 2
