-- Crash codes with their label (Relation_Junction).
SELECT raw_case AS ST_CASE, Year AS Y, raw_rj AS code, Relation_Junction AS label FROM {{accident_rows}} a
