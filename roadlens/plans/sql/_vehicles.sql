(
  SELECT v.ST_CASE || substr(v.yr_fill, 3, 2) AS UNIQ_ID, v.yr_fill AS YEAR, v.VEH_NO,
    {{make|v.MAKE|v.vy}} AS MAKE,
    {{model_year|v.MOD_YEAR}} AS MOD_YEAR,
    coalesce(sn.name, 'Unknown') AS L_STAT,
    CASE WHEN v.TRAV_SP = '97' AND v.vy <= 2008 THEN '> 96 mph'
         WHEN v.TRAV_SP = '98' AND v.vy <= 2008 THEN 'Not Reported'
         WHEN v.TRAV_SP = '99' AND v.vy <= 2008 THEN 'Unknown'
         WHEN v.TRAV_SP = '997' THEN '> 151 mph' WHEN v.TRAV_SP = '998' THEN 'Not Reported' WHEN v.TRAV_SP = '999' THEN 'Unknown'
         ELSE v.TRAV_SP END AS TRAV_SP,
    CASE WHEN v.DR_HGT IN ('998', '999') THEN NULL ELSE {{int|v.DR_HGT}} END AS DR_HGT,
    CASE WHEN v.DR_WGT = '997' OR v.DR_HGT IN ('998', '999') THEN NULL ELSE {{int|v.DR_WGT}} END AS DR_WGT,
    {{int|v.DEATHS}} AS DEATHS,
    TRY_CAST(regexp_extract(v.SOURCE_FILE, '([0-9]{4})[^/]*$', 1) AS INTEGER) AS file_year,
    v.TRAV_SP AS raw_speed, v.ST_CASE AS raw_case, v.MAKE AS raw_make, v.vy AS vy
  FROM (
    SELECT x.*, coalesce(x.YEAR, regexp_extract(x.SOURCE_FILE, '([0-9]{4})[^/]*$', 1)) AS yr_fill,
           CASE WHEN regexp_full_match(coalesce(x.YEAR, regexp_extract(x.SOURCE_FILE, '([0-9]{4})[^/]*$', 1)), '[0-9]{4}')
                THEN CAST(coalesce(x.YEAR, regexp_extract(x.SOURCE_FILE, '([0-9]{4})[^/]*$', 1)) AS INTEGER) END AS vy
    FROM crash_vehicle x WHERE x.ST_CASE <> 'ST_CASE'
  ) v
  LEFT JOIN {{make_names}} AS mk(code, name) ON v.MAKE = mk.code
  LEFT JOIN {{state_names}} AS sn(code, name) ON v.L_STAT = sn.code
)
