(
  SELECT v.ST_CASE, v.yr, v.DEATHS, coalesce(t.VEHICLE_TYPE, 'Unknown') AS Vehicle_Type
  FROM (SELECT x.*, coalesce(TRY_CAST(CASE WHEN length(YEAR) < 4 THEN '19' || YEAR ELSE YEAR END AS INTEGER),
                             TRY_CAST(regexp_extract(SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER)) AS yr
        FROM @1 x WHERE ST_CASE IS DISTINCT FROM 'ST_CASE') v
  LEFT JOIN (SELECT DISTINCT * FROM vehicle_body) b
    ON b.ST_CASE = TRY_CAST(v.ST_CASE AS BIGINT) AND b.CASE_YEAR = v.yr AND b.VEH_NO = TRY_CAST(v.VEH_NO AS BIGINT)
  LEFT JOIN body_type_code t ON t.BODY_TYP = b.BODY_TYP AND v.yr BETWEEN t.FIRST_YEAR AND t.LAST_YEAR
)
