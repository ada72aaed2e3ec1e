-- Drift forecasts of the three states with the most historical deaths.
SELECT t.rank, f.State, f.h, f.Year, f.value
FROM {{drift|series}} f
JOIN (SELECT State, CAST(row_number() OVER (ORDER BY sum(Fatals) DESC, State) AS INTEGER) AS rank
      FROM {{fatalities}} x GROUP BY State ORDER BY rank LIMIT 3) t ON t.State = f.State
