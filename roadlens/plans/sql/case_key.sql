-- Crash case keys.
SELECT raw_case AS ST_CASE, yr_txt AS YEAR_TEXT, Case_Number AS case_key FROM {{accident_rows}} a
