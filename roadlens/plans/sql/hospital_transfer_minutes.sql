-- EMS arrival to hospital arrival minutes per decade and rural/urban class.
SELECT CAST(Year - Year % 10 AS INTEGER) AS decade, Rural_Or_Urban, count(*) AS n, avg(minutes) AS mean_minutes,
       CAST(max(minutes) AS INTEGER) AS max_minutes
FROM (
  SELECT Year, Rural_Or_Urban, ((hh * 60 + hm) - (ah * 60 + am) + 1440) % 1440 AS minutes
  FROM (
    SELECT a.*, {{int|raw_arr_hour}} AS ah, {{int|raw_arr_min}} AS am, {{int|raw_hosp_hr}} AS hh, {{int|raw_hosp_mn}} AS hm
    FROM {{accident_rows}} a
  ) t
  WHERE ah BETWEEN 0 AND 23 AND am BETWEEN 0 AND 59 AND hh BETWEEN 0 AND 23 AND hm BETWEEN 0 AND 59
) m
GROUP BY 1, 2
