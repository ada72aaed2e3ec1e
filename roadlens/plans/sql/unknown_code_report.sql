-- Coded values that no codebook rule matches in their year, per column.
WITH c AS (
  SELECT *, TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER) AS y FROM crash WHERE STATE <> 'STATE'
), p AS (
  SELECT *, CASE WHEN regexp_full_match(coalesce(YEAR, regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1)), '[0-9]{4}')
                 THEN CAST(coalesce(YEAR, regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1)) AS INTEGER) END AS y
  FROM crash_person WHERE AGE <> 'AGE'
), v AS (
  SELECT *, CASE WHEN regexp_full_match(coalesce(YEAR, regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1)), '[0-9]{4}')
                 THEN CAST(coalesce(YEAR, regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1)) AS INTEGER) END AS y
  FROM crash_vehicle WHERE ST_CASE <> 'ST_CASE'
), checked AS (
  SELECT 'STATE' AS "column", STATE AS value, y, STATE IN (SELECT code FROM {{state_names}} AS s(code, name)) AS known FROM c
  UNION ALL SELECT 'DAY_WEEK', DAY_WEEK, y, DAY_WEEK IN ('1', '2', '3', '4', '5', '6', '7', '9') FROM c
  UNION ALL SELECT 'LGT_COND', LGT_COND, y,
    LGT_COND IN ('1', '4', '5', '8', '9') OR (LGT_COND IN ('2', '3') AND y IS NOT NULL)
    OR (LGT_COND = '6' AND (y <= 1979 OR y >= 2009)) OR (LGT_COND = '7' AND y >= 2009) FROM c
  UNION ALL SELECT 'WEATHER', WEATHER, y,
    WEATHER IN ('0', '4', '10', '11', '12', '98', '9', '99') OR (WEATHER IN ('1', '2', '3', '5', '6', '7', '8') AND y IS NOT NULL) FROM c
  UNION ALL SELECT 'TYP_INT', TYP_INT, y, TYP_INT IN ('1', '2', '3', '4', '5', '6', '7', '10', '11', '8', '98', '9', '99') FROM c
  UNION ALL SELECT 'MAN_COLL', MAN_COLL, y,
    MAN_COLL IN ('0', '99') OR (MAN_COLL IN ('1', '2', '3', '4', '5', '6', '7', '9') AND y IS NOT NULL)
    OR (MAN_COLL IN ('8', '10', '11', '98') AND y >= 2002) FROM c
  UNION ALL SELECT 'REL_ROAD', REL_ROAD, y, REL_ROAD IN ('1', '2', '3', '4', '5', '6', '7', '8', '10', '11', '12', '98', '9', '99') FROM c
  UNION ALL SELECT 'SEX', SEX, y, SEX IN ('1', '2', '8', '9') FROM p
  UNION ALL SELECT 'RACE', RACE, y, RACE IN ('0', '1', '2', '3', '4', '5', '6', '7', '18', '19', '28', '38', '48', '58', '68', '78', '97', '98', '99') FROM p
  UNION ALL SELECT 'MAKE', MAKE, y, MAKE IN (SELECT code FROM {{make_names}} AS m(code, name))
    OR (MAKE IN ('35', '57', '59', '60', '61', '62', '63', '64', '65', '67', '69', '70', '88') AND y IS NOT NULL) FROM p
  UNION ALL SELECT 'L_STAT', L_STAT, y, L_STAT IN (SELECT code FROM {{state_names}} AS s(code, name)) FROM v
  UNION ALL SELECT 'MAKE', MAKE, y, MAKE IN (SELECT code FROM {{make_names}} AS m(code, name))
    OR (MAKE IN ('35', '57', '59', '60', '61', '62', '63', '64', '65', '67', '69', '70', '88') AND y IS NOT NULL) FROM v
)
SELECT "column", value, count(*) AS rows, CAST(min(y) AS INTEGER) AS first_year, CAST(max(y) AS INTEGER) AS last_year
FROM checked WHERE value IS NOT NULL AND NOT coalesce(known, FALSE)
GROUP BY "column", value
