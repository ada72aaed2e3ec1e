-- Crash codes with their label (Type_of_Intersection).
SELECT raw_case AS ST_CASE, Year AS Y, raw_int AS code, Type_of_Intersection AS label FROM {{accident_rows}} a
