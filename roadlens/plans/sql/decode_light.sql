-- Crash codes with their label (Light_Conditions).
SELECT raw_case AS ST_CASE, Year AS Y, raw_light AS code, Light_Conditions AS label FROM {{accident_rows}} a
