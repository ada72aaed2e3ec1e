-- Crash clock times.
SELECT raw_case AS ST_CASE, Time_of_Accident AS crash_time, Notification_Time AS notified, EMS_Arrival_Time AS ems_arrival, Hospital_Arrival_Time AS hospital_arrival FROM {{accident_rows}} a
