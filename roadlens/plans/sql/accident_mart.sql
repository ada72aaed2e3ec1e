-- The 32-column accident mart over clean crash rows (default, unrepaired rules).
SELECT Case_Number, Year, Date, Day_Of_Week, State, City, County, Time_of_Accident, Notification_Time, EMS_Arrival_Time, Hospital_Arrival_Time, Num_Per_Inv, Fatals, Num_Drunk_Dr, Num_Veh_Trans, Num_All_Veh, Num_Per_in_Veh, Num_Per_Not_in_Veh, Num_Forms_Sub_Not_in_Veh, Num_Parked_Veh, Light_Conditions, Weather_Conditions, On_Nat_Highway_Sys, Rural_Or_Urban, Route_Trafficway, Relation_Junction, Relation_Trafficway, Type_of_Intersection, Manner_of_Collision, Sch_Bus_Involved, Latitude, Longitude
FROM {{accident_rows}} a
