-- Drift forecasts rounded (halves away from zero), summed per year and state, ordered.
SELECT Year, State, CAST(sum(round(value)) AS DOUBLE) AS Forcasted_Fatals FROM {{drift|series}} f GROUP BY Year, State ORDER BY Year, State
