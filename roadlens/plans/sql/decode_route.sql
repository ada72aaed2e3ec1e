-- Crash codes with their label (Route_Trafficway).
SELECT raw_case AS ST_CASE, Year AS Y, raw_rt AS code, Route_Trafficway AS label FROM {{accident_rows}} a
