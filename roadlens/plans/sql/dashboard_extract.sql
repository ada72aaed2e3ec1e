-- Crashes and deaths per state, year and make, with totals; makes are counted once per crash row.
WITH f AS (
  SELECT row_number() OVER () AS id, State, Year, Deaths,
         ST_CASE || substr(CASE WHEN length(YEAR_RAW) < 4 THEN '19' || YEAR_RAW ELSE YEAR_RAW END, 3, 2) AS UNIQ_ID
  FROM {{crash_facts}} WHERE Year IS NOT NULL
), labelled AS (
  SELECT State, Year, 'All' AS Make, Deaths FROM f
  UNION ALL
  SELECT f.State, f.Year, m.MAKE, f.Deaths FROM f
  JOIN (SELECT DISTINCT UNIQ_ID, MAKE FROM {{vehicles}} WHERE MAKE IS NOT NULL) m ON m.UNIQ_ID = f.UNIQ_ID
)
SELECT CASE WHEN grouping(State) = 1 THEN 'All' ELSE State END AS State, Year, Make,
       count(*) AS crashes, CAST(coalesce(sum(Deaths), 0) AS BIGINT) AS Fatals
FROM labelled GROUP BY GROUPING SETS ((State, Year, Make), (State, Make), (Year, Make), (Make))
