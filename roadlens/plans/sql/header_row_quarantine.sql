-- Repeated header rows per entity and file.
SELECT 'crash' AS entity, SOURCE_FILE, count(*) AS header_rows FROM crash WHERE STATE = 'STATE' GROUP BY SOURCE_FILE
UNION ALL
SELECT 'person', SOURCE_FILE, count(*) FROM crash_person WHERE AGE = 'AGE' GROUP BY SOURCE_FILE
UNION ALL
SELECT 'vehicle', SOURCE_FILE, count(*) FROM crash_vehicle WHERE ST_CASE = 'ST_CASE' GROUP BY SOURCE_FILE
