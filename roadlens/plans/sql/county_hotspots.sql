-- Five counties with most deaths per state.
SELECT State, County, Fatals, CAST(position AS INTEGER) AS position FROM (
  SELECT State, County, Fatals,
         row_number() OVER (PARTITION BY State ORDER BY Fatals DESC NULLS LAST, County) AS position
  FROM (SELECT State, COUNTY AS County, CAST(sum(Deaths) AS BIGINT) AS Fatals
        FROM {{crash_facts}} f WHERE COUNTY IS NOT NULL GROUP BY State, COUNTY) s
) r
WHERE position <= 5
