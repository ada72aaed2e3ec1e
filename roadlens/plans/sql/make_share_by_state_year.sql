-- Share of vehicles per make label within each crash state and file year.
WITH crash_state AS (
  SELECT UNIQ_ID, State FROM (
    SELECT c.ST_CASE || substr(CASE WHEN length(c.YEAR) < 4 THEN '19' || c.YEAR ELSE c.YEAR END, 3, 2) AS UNIQ_ID,
           coalesce(sn.name, 'Unknown') AS State,
           row_number() OVER (PARTITION BY c.ST_CASE || substr(CASE WHEN length(c.YEAR) < 4 THEN '19' || c.YEAR ELSE c.YEAR END, 3, 2)
                              ORDER BY c.LOADED_AT DESC, c.SOURCE_FILE DESC) AS rn
    FROM crash c LEFT JOIN {{state_names}} AS sn(code, name) ON c.STATE = sn.code
    WHERE c.STATE <> 'STATE'
  ) t WHERE rn = 1 AND UNIQ_ID IS NOT NULL
), counts AS (
  SELECT coalesce(s.State, 'Unknown') AS State, v.file_year AS Year, v.MAKE AS Make, count(*) AS vehicles
  FROM {{vehicles}} v LEFT JOIN crash_state s ON s.UNIQ_ID = v.UNIQ_ID
  GROUP BY 1, 2, 3
)
SELECT State, Year, Make, vehicles, vehicles::DOUBLE / sum(vehicles) OVER (PARTITION BY State, Year) AS share FROM counts
