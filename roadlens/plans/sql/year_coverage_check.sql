-- Rows per entity and file year for 1975-2020.
WITH counts AS (
  SELECT 'crash' AS entity, TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER) AS year, count(*) AS rows FROM crash GROUP BY 2
  UNION ALL
  SELECT 'person', TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER), count(*) FROM crash_person GROUP BY 2
  UNION ALL
  SELECT 'vehicle', TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER), count(*) FROM crash_vehicle GROUP BY 2
), grid AS (
  SELECT e.entity, CAST(y.year AS INTEGER) AS year
  FROM (VALUES ('crash'), ('person'), ('vehicle')) e(entity), range(1975, 2021) y(year)
)
SELECT g.entity, g.year, CAST(coalesce(c.rows, 0) AS BIGINT) AS rows, coalesce(c.rows, 0) > 0 AS present
FROM grid g LEFT JOIN counts c ON c.entity = g.entity AND c.year = g.year
