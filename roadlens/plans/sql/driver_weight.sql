-- Driver weights with the published sentinel rule.
SELECT ST_CASE, DR_WGT, DR_HGT, CASE WHEN DR_WGT = '997' OR DR_HGT IN ('998', '999') THEN NULL ELSE {{int|DR_WGT}} END AS weight FROM crash_vehicle
