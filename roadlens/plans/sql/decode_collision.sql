-- Crash codes with their label (Manner_of_Collision).
SELECT raw_case AS ST_CASE, Year AS Y, raw_coll AS code, Manner_of_Collision AS label FROM {{accident_rows}} a
