-- Each accident-mart row with each person of the same case key.
SELECT a.Case_Number, a.Year, a.Date, a.Day_Of_Week, a.State, a.City,
       p.PER_NO AS Person_Num, p.AGE AS Age, p.SEX AS Sex, p.RACE AS Race, p.FATAL AS Fatal, p.MAKE AS Make,
       p.MOD_YEAR AS Model_Year, p.VEH_NO AS Veh_Num,
       a.Time_of_Accident, a.Notification_Time, a.EMS_Arrival_Time, a.Hospital_Arrival_Time, a.Light_Conditions,
       a.Weather_Conditions, a.On_Nat_Highway_Sys, a.Rural_Or_Urban, a.Route_Trafficway, a.Relation_Junction,
       a.Relation_Trafficway, a.Type_of_Intersection, a.Manner_of_Collision, a.Latitude, a.Longitude
FROM {{accident_rows}} a
LEFT JOIN {{persons}} p ON a.Case_Number = p.UNIQ_ID
