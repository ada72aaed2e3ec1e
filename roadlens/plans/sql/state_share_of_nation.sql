-- Each state's share of the year's deaths and its rank.
SELECT State, Year, Fatals,
       CASE WHEN sum(Fatals) OVER (PARTITION BY Year) <> 0 THEN Fatals::DOUBLE / sum(Fatals) OVER (PARTITION BY Year) END AS share,
       CAST(rank() OVER (PARTITION BY Year ORDER BY Fatals DESC) AS INTEGER) AS rank
FROM {{fatalities}} t
