-- Decoded crash view: case key, expanded year, date and labels, still text.
SELECT Case_Number AS UNIQ_ID, yr_txt AS YEAR, Date AS DATE, State AS STATE, Day_Of_Week AS DAY_WEEK,
       Light_Conditions AS LGT_COND, Weather_Conditions AS WEATHER, Rural_Or_Urban AS RUR_URB,
       Type_of_Intersection AS TYP_INT, Manner_of_Collision AS MAN_COLL, Route_Trafficway AS ROUTE,
       Relation_Junction AS REL_JUNC, Relation_Trafficway AS REL_ROAD
FROM {{accident_rows}} a
