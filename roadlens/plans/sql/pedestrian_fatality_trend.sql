-- Pedestrian deaths per crash state and person file year.
WITH crash_state AS (
  SELECT UNIQ_ID, State FROM (
    SELECT c.ST_CASE || substr(CASE WHEN length(c.YEAR) < 4 THEN '19' || c.YEAR ELSE c.YEAR END, 3, 2) AS UNIQ_ID,
           coalesce(sn.name, 'Unknown') AS State,
           row_number() OVER (PARTITION BY c.ST_CASE || substr(CASE WHEN length(c.YEAR) < 4 THEN '19' || c.YEAR ELSE c.YEAR END, 3, 2)
                              ORDER BY c.LOADED_AT DESC, c.SOURCE_FILE DESC) AS rn
    FROM crash c LEFT JOIN {{state_names}} AS sn(code, name) ON c.STATE = sn.code
    WHERE c.STATE <> 'STATE'
  ) t WHERE rn = 1 AND UNIQ_ID IS NOT NULL
)
SELECT coalesce(s.State, 'Unknown') AS State,
       TRY_CAST(regexp_extract(p.SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER) AS Year,
       count(*) AS pedestrian_deaths
FROM (SELECT x.*, x.ST_CASE || substr(coalesce(x.YEAR, regexp_extract(x.SOURCE_FILE, '([0-9]{4})[^/]*$', 1)), 3, 2) AS UNIQ_ID
      FROM crash_person x WHERE x.AGE <> 'AGE' AND x.VEH_NO = '0' AND x.INJ_SEV = '4') p
LEFT JOIN crash_state s ON s.UNIQ_ID = p.UNIQ_ID
GROUP BY 1, 2
