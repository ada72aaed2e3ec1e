-- Crashes per year and manner of collision with the share of that year's crashes.
SELECT Year, Manner_of_Collision, count(*) AS crashes, count(*)::DOUBLE / sum(count(*)) OVER (PARTITION BY Year) AS share
FROM {{accident_rows}} a GROUP BY 1, 2
