-- Crash codes with their label (Weather_Conditions).
SELECT raw_case AS ST_CASE, Year AS Y, raw_weather AS code, Weather_Conditions AS label FROM {{accident_rows}} a
