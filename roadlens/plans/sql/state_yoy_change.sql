-- Year-over-year change of deaths per state.
SELECT a.State, a.Year, a.Fatals, b.Fatals AS prev_fatals,
       CAST(a.Fatals - b.Fatals AS BIGINT) AS change,
       CASE WHEN b.Fatals <> 0 THEN (a.Fatals - b.Fatals)::DOUBLE / b.Fatals END AS pct_change
FROM {{fatalities}} a
LEFT JOIN {{fatalities}} b ON a.State = b.State AND b.Year = a.Year - 1
