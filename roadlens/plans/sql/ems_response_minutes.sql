-- Notification to EMS arrival minutes per state and year.
SELECT State, Year, count(*) AS n, avg(minutes) AS mean_minutes, CAST(median(minutes) AS DOUBLE) AS median_minutes
FROM (
  SELECT State, Year, ((ah * 60 + am) - (nh * 60 + nm) + 1440) % 1440 AS minutes
  FROM (
    SELECT f.*,
      CASE WHEN regexp_full_match(trim(NOT_HOUR), '[0-9]+') THEN TRY_CAST(NOT_HOUR AS INTEGER) END AS nh,
      CASE WHEN regexp_full_match(trim(NOT_MIN), '[0-9]+') THEN TRY_CAST(NOT_MIN AS INTEGER) END AS nm,
      CASE WHEN regexp_full_match(trim(ARR_HOUR), '[0-9]+') THEN TRY_CAST(ARR_HOUR AS INTEGER) END AS ah,
      CASE WHEN regexp_full_match(trim(ARR_MIN), '[0-9]+') THEN TRY_CAST(ARR_MIN AS INTEGER) END AS am
    FROM {{crash_facts}} f
  ) t
  WHERE nh BETWEEN 0 AND 23 AND nm BETWEEN 0 AND 59 AND ah BETWEEN 0 AND 23 AND am BETWEEN 0 AND 59
) m
GROUP BY State, Year
