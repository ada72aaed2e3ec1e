-- Trailing three-calendar-year deaths per state.
SELECT a.State, a.Year, CAST(sum(b.Fatals) AS BIGINT) AS sum3, CAST(count(*) AS INTEGER) AS years3,
       sum(b.Fatals)::DOUBLE / count(*) AS avg3
FROM {{fatalities}} a
JOIN {{fatalities}} b ON a.State = b.State AND b.Year BETWEEN a.Year - 2 AND a.Year
GROUP BY a.State, a.Year
