-- Crash rows and deaths per decoded weather condition.
SELECT Weather_Conditions, count(*) AS crashes, CAST(sum(Fatals) AS BIGINT) AS Fatals FROM {{accident_rows}} a GROUP BY 1
