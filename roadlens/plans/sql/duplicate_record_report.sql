-- Exact duplicate rows and repeated keys per entity and file (header rows excluded).
WITH cr AS (SELECT * FROM crash WHERE STATE IS DISTINCT FROM 'STATE'),
pr AS (SELECT * FROM crash_person WHERE AGE IS DISTINCT FROM 'AGE'),
vr AS (SELECT * FROM crash_vehicle WHERE ST_CASE IS DISTINCT FROM 'ST_CASE'),
stats AS (
  SELECT 'crash' AS entity, SOURCE_FILE, count(*) AS rows,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM cr x WHERE x.SOURCE_FILE = cr.SOURCE_FILE)) AS exact_duplicates
  FROM cr GROUP BY SOURCE_FILE
  UNION ALL
  SELECT 'person', SOURCE_FILE, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM pr x WHERE x.SOURCE_FILE = pr.SOURCE_FILE))
  FROM pr GROUP BY SOURCE_FILE
  UNION ALL
  SELECT 'vehicle', SOURCE_FILE, count(*),
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM vr x WHERE x.SOURCE_FILE = vr.SOURCE_FILE))
  FROM vr GROUP BY SOURCE_FILE
), keys AS (
  SELECT 'crash' AS entity, SOURCE_FILE, count(*) FILTER (WHERE n > 1) AS repeated_keys
  FROM (SELECT SOURCE_FILE, ST_CASE, YEAR, count(*) AS n FROM (SELECT DISTINCT * FROM cr) d GROUP BY ALL) k GROUP BY SOURCE_FILE
  UNION ALL
  SELECT 'person', SOURCE_FILE, count(*) FILTER (WHERE n > 1)
  FROM (SELECT SOURCE_FILE, ST_CASE, YEAR, VEH_NO, PER_NO, count(*) AS n FROM (SELECT DISTINCT * FROM pr) d GROUP BY ALL) k GROUP BY SOURCE_FILE
  UNION ALL
  SELECT 'vehicle', SOURCE_FILE, count(*) FILTER (WHERE n > 1)
  FROM (SELECT SOURCE_FILE, ST_CASE, YEAR, VEH_NO, count(*) AS n FROM (SELECT DISTINCT * FROM vr) d GROUP BY ALL) k GROUP BY SOURCE_FILE
)
SELECT s.entity, s.SOURCE_FILE, s.rows, CAST(s.exact_duplicates AS BIGINT) AS exact_duplicates, CAST(k.repeated_keys AS BIGINT) AS repeated_keys
FROM stats s JOIN keys k ON s.entity = k.entity AND s.SOURCE_FILE = k.SOURCE_FILE
