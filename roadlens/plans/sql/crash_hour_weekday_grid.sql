-- Crashes and deaths by stored weekday and hour.
SELECT CASE DAY_WEEK WHEN '1' THEN 'Sunday' WHEN '2' THEN 'Monday' WHEN '3' THEN 'Tuesday'
         WHEN '4' THEN 'Wednesday' WHEN '5' THEN 'Thursday' WHEN '6' THEN 'Friday'
         WHEN '7' THEN 'Saturday' WHEN '9' THEN 'Unknown' ELSE DAY_WEEK END AS Day_Of_Week,
       CAST(CASE WHEN h BETWEEN 0 AND 23 THEN h END AS INTEGER) AS hour,
       count(*) AS crashes, CAST(sum(Deaths) AS BIGINT) AS Fatals
FROM (SELECT f.*, CASE WHEN regexp_full_match(trim(HOUR), '[+-]?[0-9]+') THEN TRY_CAST(HOUR AS INTEGER) END AS h
      FROM {{crash_facts}} f) t
GROUP BY 1, 2
