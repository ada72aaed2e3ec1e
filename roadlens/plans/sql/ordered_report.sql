-- Deaths per year and state, sorted.
SELECT * FROM {{fatalities}} f ORDER BY Year, State
