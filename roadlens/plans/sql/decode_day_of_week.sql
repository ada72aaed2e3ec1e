-- Crash codes with their label (Day_Of_Week).
SELECT raw_case AS ST_CASE, Year AS Y, raw_day AS code, Day_Of_Week AS label FROM {{accident_rows}} a
