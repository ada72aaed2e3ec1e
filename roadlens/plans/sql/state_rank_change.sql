-- Deaths rank per state and year with the rank the year before.
WITH r AS (SELECT State, Year, CAST(rank() OVER (PARTITION BY Year ORDER BY Fatals DESC) AS INTEGER) AS rank FROM {{fatalities}} f)
SELECT a.State, a.Year, a.rank, b.rank AS prev_rank, CAST(b.rank - a.rank AS INTEGER) AS change
FROM r a LEFT JOIN r b ON b.State = a.State AND b.Year = a.Year - 1
