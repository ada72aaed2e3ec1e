-- Share of crash rows with a drinking driver per year.
SELECT Year, count(*) AS crashes,
       count(*) FILTER (WHERE drunk >= 1) AS drunk_crashes,
       (count(*) FILTER (WHERE drunk >= 1))::DOUBLE / count(*) AS share,
       CAST(sum(Deaths) FILTER (WHERE drunk >= 1) AS BIGINT) AS Fatals
FROM (
  SELECT f.*, CASE WHEN regexp_full_match(trim(DRUNK_DR), '[+-]?[0-9]+') THEN TRY_CAST(DRUNK_DR AS INTEGER) END AS drunk
  FROM {{crash_facts}} f
) t
WHERE drunk IS NOT NULL
GROUP BY Year
