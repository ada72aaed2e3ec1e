-- Crash rows whose crash year is before the year of their file.
SELECT SOURCE_FILE, count(*) AS late_rows, CAST(min(Year) AS INTEGER) AS earliest_year
FROM {{crash_facts}} f
WHERE Year < TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER)
GROUP BY SOURCE_FILE
