(
  SELECT p.ST_CASE || substr(p.yr_fill, 3, 2) AS UNIQ_ID, p.yr_fill AS YEAR, p.VEH_NO, p.PER_NO,
    CASE WHEN p.AGE = '0' THEN 1 WHEN p.AGE IN ('998', '999') THEN NULL ELSE {{int|p.AGE}} END AS AGE,
    CASE p.SEX WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' WHEN '8' THEN 'Not Reported' WHEN '9' THEN 'Unknown' ELSE p.SEX END AS SEX,
    CASE p.RACE WHEN '0' THEN 'Not a Fatality (Not Applicable)' WHEN '1' THEN 'White' WHEN '2' THEN 'Black'
      WHEN '3' THEN 'American Indian (Includes Alaska Native' WHEN '4' THEN 'Chinese' WHEN '5' THEN 'Japanese'
      WHEN '6' THEN 'Hawaiian (Includes Part-Hawaiian)' WHEN '7' THEN 'Filipino' WHEN '18' THEN 'Asian Indian'
      WHEN '19' THEN 'Other Indian (Includes South and Central America)' WHEN '28' THEN 'Korean' WHEN '38' THEN 'Samoan'
      WHEN '48' THEN 'Vietnamese' WHEN '58' THEN 'Guamanian' WHEN '68' THEN 'Other Asian or Pacific Islander'
      WHEN '78' THEN 'Combined Asian Pacific Islander (No Specific Race)' WHEN '97' THEN 'Multiple Races (Mixed)'
      WHEN '98' THEN 'All Other Races' WHEN '99' THEN 'Unknown' ELSE p.RACE END AS RACE,
    CASE WHEN p.INJ_SEV = '4' THEN 1 ELSE 0 END AS FATAL,
    {{make|p.MAKE|p.py}} AS MAKE,
    {{model_year|p.MOD_YEAR}} AS MOD_YEAR,
    p.py AS py
  FROM (
    SELECT x.*, coalesce(x.YEAR, regexp_extract(x.SOURCE_FILE, '([0-9]{4})[^/]*$', 1)) AS yr_fill,
           CASE WHEN regexp_full_match(coalesce(x.YEAR, regexp_extract(x.SOURCE_FILE, '([0-9]{4})[^/]*$', 1)), '[0-9]{4}')
                THEN CAST(coalesce(x.YEAR, regexp_extract(x.SOURCE_FILE, '([0-9]{4})[^/]*$', 1)) AS INTEGER) END AS py
    FROM crash_person x WHERE x.AGE <> 'AGE'
  ) p
  LEFT JOIN {{make_names}} AS mk(code, name) ON p.MAKE = mk.code
)
