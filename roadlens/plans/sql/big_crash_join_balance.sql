-- People per crash for the ten crashes with most accident-person rows.
SELECT CAST(row_number() OVER (ORDER BY person_rows DESC, Case_Number NULLS FIRST, Year NULLS FIRST) AS INTEGER) AS position,
       Case_Number, Year, person_rows, fatal_rows
FROM (
  SELECT a.Case_Number, a.Year, count(p.PER_NO) AS person_rows, count(*) FILTER (WHERE p.FATAL = 1) AS fatal_rows
  FROM {{accident_rows}} a LEFT JOIN {{persons}} p ON a.Case_Number = p.UNIQ_ID
  GROUP BY a.Case_Number, a.Year
) t
ORDER BY person_rows DESC, Case_Number NULLS FIRST, Year NULLS FIRST
LIMIT 10
