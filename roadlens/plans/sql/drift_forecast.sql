-- Random walk with drift per state, three years ahead with 0.9 intervals.
SELECT * FROM {{drift|series}} f
