-- Driver heights without sentinels.
SELECT ST_CASE, DR_HGT, CASE WHEN DR_HGT IN ('998', '999') THEN NULL ELSE {{int|DR_HGT}} END AS height FROM crash_vehicle
