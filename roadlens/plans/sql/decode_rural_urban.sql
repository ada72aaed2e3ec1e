-- Crash codes with their label (Rural_Or_Urban).
SELECT raw_case AS ST_CASE, Year AS Y, raw_ru AS code, Rural_Or_Urban AS label FROM {{accident_rows}} a
