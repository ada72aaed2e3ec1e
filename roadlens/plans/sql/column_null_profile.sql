-- NULL share per entity, file year and data column.
WITH c AS (UNPIVOT (SELECT TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER) AS fy,
                             (COLUMNS(* EXCLUDE (SOURCE_FILE, LOADED_AT)) IS NULL) FROM crash)
           ON COLUMNS(* EXCLUDE (fy)) INTO NAME col VALUE nul),
p AS (UNPIVOT (SELECT TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER) AS fy,
                             (COLUMNS(* EXCLUDE (SOURCE_FILE, LOADED_AT)) IS NULL) FROM crash_person)
           ON COLUMNS(* EXCLUDE (fy)) INTO NAME col VALUE nul),
v AS (UNPIVOT (SELECT TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER) AS fy,
                             (COLUMNS(* EXCLUDE (SOURCE_FILE, LOADED_AT)) IS NULL) FROM crash_vehicle)
           ON COLUMNS(* EXCLUDE (fy)) INTO NAME col VALUE nul)
SELECT entity, fy AS year, col AS column, count(*) AS rows, count(*) FILTER (WHERE nul) AS nulls,
       (count(*) FILTER (WHERE nul))::DOUBLE / count(*) AS null_share
FROM (SELECT 'crash' AS entity, * FROM c UNION ALL SELECT 'person', * FROM p UNION ALL SELECT 'vehicle', * FROM v) t
GROUP BY 1, 2, 3
