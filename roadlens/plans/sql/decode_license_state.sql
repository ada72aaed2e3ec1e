-- Licence state codes with their label.
SELECT v.ST_CASE, v.L_STAT AS code, coalesce(sn.name, 'Unknown') AS label
FROM crash_vehicle v LEFT JOIN {{state_names}} AS sn(code, name) ON v.L_STAT = sn.code
