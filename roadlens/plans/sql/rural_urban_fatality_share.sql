-- Deaths per year and rural/urban class with the class's share of the year's deaths.
SELECT Year, Rural_Or_Urban, Fatals,
       CASE WHEN sum(Fatals) OVER (PARTITION BY Year) <> 0 THEN Fatals::DOUBLE / sum(Fatals) OVER (PARTITION BY Year) END AS share
FROM (SELECT Year, Rural_Or_Urban, CAST(sum(Fatals) AS BIGINT) AS Fatals FROM {{accident_rows}} a GROUP BY 1, 2) t
