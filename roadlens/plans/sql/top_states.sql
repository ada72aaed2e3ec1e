-- The ten states with the most deaths, ranked.
SELECT CAST(row_number() OVER (ORDER BY Fatals DESC NULLS LAST, State) AS INTEGER) AS rank, State, Fatals
FROM (SELECT State, CAST(sum(Deaths) AS BIGINT) AS Fatals FROM {{crash_facts}} f GROUP BY State) t
ORDER BY rank
LIMIT 10
