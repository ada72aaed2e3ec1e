-- Notification to EMS arrival minutes per year and rural/urban class.
SELECT Year, Rural_Or_Urban, count(*) AS n, avg(minutes) AS mean_minutes, CAST(median(minutes) AS DOUBLE) AS median_minutes
FROM (
  SELECT Year, Rural_Or_Urban, ((ah * 60 + am) - (nh * 60 + nm) + 1440) % 1440 AS minutes
  FROM (
    SELECT a.*, {{int|raw_not_hour}} AS nh, {{int|raw_not_min}} AS nm, {{int|raw_arr_hour}} AS ah, {{int|raw_arr_min}} AS am
    FROM {{accident_rows}} a
  ) t
  WHERE nh BETWEEN 0 AND 23 AND nm BETWEEN 0 AND 59 AND ah BETWEEN 0 AND 23 AND am BETWEEN 0 AND 59
) m
GROUP BY 1, 2
