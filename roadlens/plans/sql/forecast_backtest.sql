-- Drift forecasts of each state's last three years against the series.
SELECT a.State, a.Year, a.Fatals AS actual, f.value AS forecast, abs(f.value - a.Fatals) AS abs_error,
       CASE WHEN a.Fatals <> 0 THEN abs(f.value - a.Fatals) / abs(a.Fatals) END AS pct_error
FROM (SELECT s.*, row_number() OVER (PARTITION BY State ORDER BY Year DESC) AS back, count(*) OVER (PARTITION BY State) AS n
      FROM {{series}} s) a
JOIN {{drift|train_series}} f ON f.State = a.State AND f.Year = a.Year
WHERE a.n >= 6 AND a.back <= 3
