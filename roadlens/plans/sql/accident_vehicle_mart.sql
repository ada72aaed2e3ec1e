-- Each accident-mart row with each vehicle of the same case key.
SELECT a.Case_Number, a.Year, a.Date, a.Day_Of_Week, a.State, a.City, a.County,
       v.VEH_NO AS Veh_Num, v.MAKE AS Make, v.MOD_YEAR AS Model_Year, v.TRAV_SP AS Veh_Speed,
       v.DR_HGT AS Driver_Height, v.DR_WGT AS Driver_Weight, v.L_STAT AS License_State, v.DEATHS AS Deaths_in_Veh,
       a.Time_of_Accident, a.Notification_Time, a.EMS_Arrival_Time, a.Hospital_Arrival_Time, a.Light_Conditions,
       a.Weather_Conditions, a.Rural_Or_Urban, a.Route_Trafficway, a.Relation_Junction, a.Relation_Trafficway,
       a.Type_of_Intersection, a.Manner_of_Collision, a.Latitude, a.Longitude
FROM {{accident_rows}} a
LEFT JOIN {{vehicles}} v ON a.Case_Number = v.UNIQ_ID
