(
WITH obs AS (SELECT State, Year, CAST(Fatals AS DOUBLE) AS v FROM {{fatalities}} f),
span AS (SELECT State, min(Year) AS lo, max(Year) AS hi FROM obs GROUP BY State),
grid AS (SELECT s.State, CAST(g.y AS INTEGER) AS Year FROM span s, generate_series(s.lo, s.hi) AS g(y)),
j AS (
  SELECT g.State, g.Year, o.v,
         (SELECT max(Year) FROM obs p WHERE p.State = g.State AND p.Year <= g.Year) AS y0,
         (SELECT min(Year) FROM obs n WHERE n.State = g.State AND n.Year >= g.Year) AS y1
  FROM grid g LEFT JOIN obs o ON o.State = g.State AND o.Year = g.Year
)
SELECT j.State, j.Year, coalesce(j.v, a.v + (b.v - a.v) * (j.Year - j.y0) / (j.y1 - j.y0)) AS Fatals
FROM j JOIN obs a ON a.State = j.State AND a.Year = j.y0 JOIN obs b ON b.State = j.State AND b.Year = j.y1
)
