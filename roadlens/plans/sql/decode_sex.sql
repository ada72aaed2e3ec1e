-- Person sex codes with their label.
SELECT ST_CASE, SEX AS code, CASE SEX WHEN '1' THEN 'Male' WHEN '2' THEN 'Female' WHEN '8' THEN 'Not Reported' WHEN '9' THEN 'Unknown' ELSE SEX END AS label FROM crash_person
