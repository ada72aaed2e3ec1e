(
WITH c AS (
  SELECT c.*, CASE WHEN length(c.YEAR) < 4 THEN '19' || c.YEAR ELSE c.YEAR END AS yr_txt
  FROM crash c WHERE c.STATE <> 'STATE'
), y AS (
  SELECT c.*, TRY_CAST(yr_txt AS INTEGER) AS yr,
         concat_ws('', LAND_USE, CASE WHEN TRY_CAST(yr_txt AS INTEGER) >= 1987 THEN ROAD_FNC END, RUR_URB) AS ru,
         concat_ws('', ROUTE, CL_TWAY) AS rt,
         concat_ws('', REL_JUNC, RELJCT2) AS rj,
         regexp_extract(concat_ws('-', yr_txt, MONTH, DAY), '^([0-9]{4})(-([0-9]{1,2})(-([0-9]{1,2}))?)?$', ['y', 'x1', 'm', 'x2', 'd']) AS dp
  FROM c
)
SELECT
  yr_txt, ST_CASE AS raw_case, STATE AS raw_state, DAY_WEEK AS raw_day, LGT_COND AS raw_light, TYP_INT AS raw_int,
  MAN_COLL AS raw_coll, REL_ROAD AS raw_road, ru AS raw_ru, rt AS raw_rt, rj AS raw_rj, WEATHER AS raw_weather, NOT_HOUR AS raw_not_hour, NOT_MIN AS raw_not_min, ARR_HOUR AS raw_arr_hour, ARR_MIN AS raw_arr_min, HOSP_HR AS raw_hosp_hr, HOSP_MN AS raw_hosp_mn,
  ST_CASE || substr(yr_txt, 3, 2) AS Case_Number,
  yr AS Year,
  CASE WHEN dp.y <> '' THEN TRY_CAST(printf('%s-%02d-%02d', dp.y, CAST(coalesce(nullif(dp.m, ''), '1') AS INTEGER), CAST(coalesce(nullif(dp.d, ''), '1') AS INTEGER)) AS DATE) END AS Date,
  CASE DAY_WEEK WHEN '1' THEN 'Sunday' WHEN '2' THEN 'Monday' WHEN '3' THEN 'Tuesday' WHEN '4' THEN 'Wednesday'
    WHEN '5' THEN 'Thursday' WHEN '6' THEN 'Friday' WHEN '7' THEN 'Saturday' WHEN '9' THEN 'Unknown' ELSE DAY_WEEK END AS Day_Of_Week,
  coalesce(sn.name, 'Unknown') AS State,
  CITY AS City,
  COUNTY AS County,
  {{clock|HOUR|MINUTE| }} AS Time_of_Accident,
  {{clock|NOT_HOUR|NOT_MIN| }} AS Notification_Time,
  {{clock|ARR_HOUR|ARR_MIN| }} AS EMS_Arrival_Time,
  {{clock|HOSP_HR|HOSP_MN|:}} AS Hospital_Arrival_Time,
  CASE WHEN regexp_full_match(trim(PERSONS), '[+-]?[0-9]+') THEN TRY_CAST(PERSONS AS INTEGER) END AS Num_Per_Inv,
  CASE WHEN regexp_full_match(trim(FATALS), '[+-]?[0-9]+') THEN TRY_CAST(FATALS AS INTEGER) END AS Fatals,
  CASE WHEN regexp_full_match(trim(DRUNK_DR), '[+-]?[0-9]+') THEN TRY_CAST(DRUNK_DR AS INTEGER) END AS Num_Drunk_Dr,
  CASE WHEN regexp_full_match(trim(VE_FORMS), '[+-]?[0-9]+') THEN TRY_CAST(VE_FORMS AS INTEGER) END AS Num_Veh_Trans,
  CASE WHEN regexp_full_match(trim(VE_TOTAL), '[+-]?[0-9]+') THEN TRY_CAST(VE_TOTAL AS INTEGER) END AS Num_All_Veh,
  CASE WHEN regexp_full_match(trim(PERMVIT), '[+-]?[0-9]+') THEN TRY_CAST(PERMVIT AS INTEGER) END AS Num_Per_in_Veh,
  CASE WHEN regexp_full_match(trim(PERNOTMVIT), '[+-]?[0-9]+') THEN TRY_CAST(PERNOTMVIT AS INTEGER) END AS Num_Per_Not_in_Veh,
  CASE WHEN regexp_full_match(trim(PEDS), '[+-]?[0-9]+') THEN TRY_CAST(PEDS AS INTEGER) END AS Num_Forms_Sub_Not_in_Veh,
  CASE WHEN regexp_full_match(trim(PVH_INVL), '[+-]?[0-9]+') THEN TRY_CAST(PVH_INVL AS INTEGER) END AS Num_Parked_Veh,
  CASE
    WHEN LGT_COND = '1' THEN 'Daylight'
    WHEN LGT_COND = '2' AND yr <= 2008 THEN 'Dark'
    WHEN LGT_COND = '2' AND yr >= 2009 THEN 'Dark-Not Lighted'
    WHEN LGT_COND = '3' AND yr <= 2009 THEN 'Dark but Lighted'
    WHEN LGT_COND = '3' AND yr >= 2010 THEN 'Dark-Lighted'
    WHEN LGT_COND = '4' THEN 'Dawn'
    WHEN LGT_COND = '5' THEN 'Dusk'
    WHEN LGT_COND = '6' AND (yr <= 1979 OR yr >= 2009) THEN 'Dark-Unknown Lighting'
    WHEN LGT_COND = '7' AND yr >= 2009 THEN 'Other'
    WHEN LGT_COND = '8' THEN 'Other'
    WHEN LGT_COND = '9' THEN 'Unknown'
    ELSE LGT_COND END AS Light_Conditions,
  CASE
    WHEN WEATHER = '0' THEN 'No Adverse Atmospheric Conditions'
    WHEN WEATHER = '1' AND yr <= 1979 THEN 'Clear'
    WHEN WEATHER = '1' AND yr BETWEEN 1980 AND 1981 THEN 'Normal'
    WHEN WEATHER = '1' AND yr BETWEEN 1982 AND 2006 THEN 'No Adverse Atmospheric Conditions'
    WHEN WEATHER = '1' AND yr BETWEEN 2007 AND 2009 THEN 'Clear/Cloud (No Adverse Conditions)'
    WHEN WEATHER = '1' AND yr >= 2010 THEN 'Clear'
    WHEN WEATHER = '2' AND (yr <= 1981 OR yr >= 2010) THEN 'Rain'
    WHEN WEATHER = '2' AND yr BETWEEN 1982 AND 2009 THEN 'Rain(Mist)'
    WHEN WEATHER = '3' AND yr <= 1981 THEN 'Sleet'
    WHEN WEATHER = '3' AND yr BETWEEN 1982 AND 2009 THEN 'Sleet(Hail)'
    WHEN WEATHER = '3' AND yr >= 2010 THEN 'Sleet, Hail (Freezing Rain or Drizzle)'
    WHEN WEATHER = '4' THEN 'Snow'
    WHEN WEATHER = '5' AND yr <= 2006 THEN 'Fog'
    WHEN WEATHER = '5' AND yr >= 2007 THEN 'Fog, Smog, Smoke'
    WHEN WEATHER = '6' AND yr <= 2006 THEN 'Rain and Fog'
    WHEN WEATHER = '6' AND yr >= 2007 THEN 'Severe Crosswinds'
    WHEN WEATHER = '7' AND yr <= 1979 THEN 'Cloudy'
    WHEN WEATHER = '7' AND yr BETWEEN 1980 AND 2006 THEN 'Sleet and Fog'
    WHEN WEATHER = '7' AND yr >= 2007 THEN 'Blowing Sand, Soil, Dirt'
    WHEN WEATHER = '8' AND yr <= 2006 THEN 'Other: Smog, Smoke, Blowing Sand or Dust'
    WHEN WEATHER = '8' AND yr >= 2007 THEN 'Other'
    WHEN WEATHER = '10' THEN 'Cloudy'
    WHEN WEATHER = '11' THEN 'Blowing Snow'
    WHEN WEATHER = '12' THEN 'Freezing Rain or Drizzle'
    WHEN WEATHER = '98' THEN 'Not Reported'
    WHEN WEATHER IN ('9', '99') THEN 'Unknown'
    ELSE WEATHER END AS Weather_Conditions,
  TRY_CAST(NHS AS BOOLEAN) AS On_Nat_Highway_Sys,
  CASE
    WHEN ru = '1' AND yr <= 1986 THEN 'Urban'
    WHEN ru IN ('1', '2', '3', '4', '5') THEN 'Rural'
    WHEN ru IN ('9', '19', '99') THEN 'Unknown'
    WHEN ru = '6' AND yr <= 2014 THEN 'Rural'
    WHEN ru = '6' AND yr >= 2015 THEN 'Trafficway Not in State Inventory'
    WHEN ru IN ('11', '12', '13', '14', '15') THEN 'Urban'
    WHEN ru = '16' AND yr <= 2014 THEN 'Urban'
    WHEN ru = '8' AND yr >= 2015 THEN 'Not Reported'
    ELSE ru END AS Rural_Or_Urban,
  CASE
    WHEN rt = '1' THEN 'Interstate'
    WHEN rt = '9' THEN 'Unknown'
    WHEN yr <= 1980 THEN CASE rt WHEN '2' THEN 'Other Limited Access' WHEN '3' THEN 'Other U.S. Route'
      WHEN '4' THEN 'Other State Route' WHEN '5' THEN 'Other Major Artery' WHEN '6' THEN 'County Road'
      WHEN '7' THEN 'Local Street' WHEN '8' THEN 'Other Road' END
    WHEN yr BETWEEN 1981 AND 1986 THEN CASE rt WHEN '2' THEN 'Other U.S. Route' WHEN '3' THEN 'Other State Route'
      WHEN '4' THEN 'County Road' WHEN '5' THEN 'Local Street' WHEN '8' THEN 'Other Road' END
    WHEN yr >= 1987 THEN CASE rt WHEN '2' THEN 'U.S. Highway' WHEN '3' THEN 'State Highway' WHEN '4' THEN 'County Road'
      WHEN '5' THEN 'Local Street-Township' WHEN '6' THEN 'Local Street-Municipality'
      WHEN '7' THEN 'Local Street-Frontage Road' WHEN '8' THEN 'Other' END
    END AS Route_Trafficway,
  CASE
    WHEN rj = '1' THEN 'Non-Junction'
    WHEN rj IN ('2', '10') THEN 'Intersection'
    WHEN rj IN ('3', '11') THEN 'Intersection-Related'
    WHEN rj = '4' AND yr <= 1990 THEN 'Intersection Area'
    WHEN rj = '4' AND yr BETWEEN 1991 AND 2009 THEN 'Driveway, Alley Access etc.'
    WHEN rj = '4' AND yr >= 2010 THEN 'Driveway Access'
    WHEN rj = '5' AND yr <= 1990 THEN 'Driveway, Alley Access etc.'
    WHEN rj = '5' AND yr >= 1991 THEN 'Entrance/Exit Ramp Related'
    WHEN rj = '6' AND yr <= 1990 THEN 'Entrance/Exit Ramp'
    WHEN rj = '6' AND yr >= 1991 THEN 'Railway Grade Crossing'
    WHEN rj = '7' AND yr <= 1990 THEN 'Railway Grade Crossing'
    WHEN rj = '7' AND yr >= 1991 THEN 'Crossover Related'
    WHEN rj = '8' AND yr <= 1990 THEN 'Crossover Related'
    WHEN rj = '8' AND yr >= 1991 THEN 'Driveway Access Related'
    WHEN rj IN ('9', '19', '99') THEN 'Unknown'
    WHEN rj = '12' THEN 'Driveway Access'
    WHEN rj = '13' THEN 'Entrance/Exit Ramp Related'
    WHEN rj = '14' THEN 'Crossover Related'
    WHEN rj = '15' THEN 'Other Location in Interchange'
    WHEN rj = '16' THEN 'Shared-Use Path Trail/Crossing'
    WHEN rj = '17' THEN 'Acceleration/Deceleration Lane'
    WHEN rj = '18' THEN 'Through Roadway'
    WHEN rj = '20' THEN 'Entrance/Exit Ramp'
    WHEN rj IN ('8', '98') THEN 'Not Reported'
    WHEN rj = '0' THEN 'None'
    ELSE rj END AS Relation_Junction,
  CASE REL_ROAD WHEN '1' THEN 'On Roadway' WHEN '2' THEN 'On Shoulder' WHEN '3' THEN 'On Median' WHEN '4' THEN 'On Roadside'
    WHEN '5' THEN 'Outside Trafficway/Outside Right-of-Way' WHEN '6' THEN 'Off Roadway-Location Unknown'
    WHEN '7' THEN 'In Parking Lane/Zone' WHEN '8' THEN 'Gore' WHEN '10' THEN 'Separator'
    WHEN '11' THEN 'Continuous Left-Turn Lane' WHEN '12' THEN 'Pedestrian Refuge Island or Traffic Island'
    WHEN '98' THEN 'Not Reported' WHEN '9' THEN 'Unknown' WHEN '99' THEN 'Unknown' ELSE REL_ROAD END AS Relation_Trafficway,
  CASE TYP_INT WHEN '1' THEN 'Not an Intersection' WHEN '2' THEN 'Four-Way Intersection' WHEN '3' THEN 'T-Intersection'
    WHEN '4' THEN 'Y-Intersection' WHEN '5' THEN 'Traffic Circle' WHEN '6' THEN 'Roundabout' WHEN '7' THEN 'Five-Point or More'
    WHEN '10' THEN 'L-Intersection' WHEN '11' THEN 'Other Intersection Type' WHEN '8' THEN 'Not Reported'
    WHEN '98' THEN 'Not Reported' WHEN '9' THEN 'Unknown' WHEN '99' THEN 'Unknown' ELSE TYP_INT END AS Type_of_Intersection,
  CASE
    WHEN MAN_COLL = '0' THEN 'Not Collision With Motor Vehicle in Transport'
    WHEN MAN_COLL = '99' THEN 'Unknown'
    WHEN yr <= 2001 THEN CASE MAN_COLL WHEN '1' THEN 'Rear-end' WHEN '2' THEN 'Head-on' WHEN '3' THEN 'Rear-to-Rear'
      WHEN '4' THEN 'Angle' WHEN '5' THEN 'Sideswipe, Same Direction' WHEN '6' THEN 'Sideswipe, Opposite Direction'
      WHEN '7' THEN 'Sideswipe (May be Same or Opposite Directoin)' WHEN '9' THEN 'Unknown' ELSE MAN_COLL END
    WHEN yr >= 2002 THEN CASE MAN_COLL WHEN '1' THEN 'Front-to-Rear' WHEN '2' THEN 'Front-to-Front'
      WHEN '3' THEN 'Angle-Front-to-Side, Same Direction' WHEN '4' THEN 'Angle-Front-to-Side, Opposite Direction'
      WHEN '5' THEN 'Angle-Front-to-Side, Right Angle' WHEN '6' THEN 'Angle' WHEN '7' THEN 'Sideswipe-Same Direction'
      WHEN '8' THEN 'Sideswipe-Opposite Direction' WHEN '9' THEN 'Rear-to-Side' WHEN '10' THEN 'Rear-to-Rear'
      WHEN '11' THEN 'Other (End-Swipes and Others)' WHEN '98' THEN 'Not Reported' ELSE MAN_COLL END
    ELSE MAN_COLL END AS Manner_of_Collision,
  TRY_CAST(SCH_BUS AS BOOLEAN) AS Sch_Bus_Involved,
  TRY_CAST(LATITUDE AS DECIMAL(7,5)) AS Latitude,
  TRY_CAST(LONGITUD AS DECIMAL(7,4)) AS Longitude
FROM y
LEFT JOIN {{state_names}} AS sn(code, name) ON y.STATE = sn.code
)
