-- Crash codes with their label (Relation_Trafficway).
SELECT raw_case AS ST_CASE, Year AS Y, raw_road AS code, Relation_Trafficway AS label FROM {{accident_rows}} a
