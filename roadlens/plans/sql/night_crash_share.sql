-- Share of crashes in dark light conditions per state and decade.
SELECT State, CAST(Year - Year % 10 AS INTEGER) AS decade, count(*) AS crashes,
       count(*) FILTER (WHERE Light_Conditions LIKE 'Dark%') AS dark_crashes,
       (count(*) FILTER (WHERE Light_Conditions LIKE 'Dark%'))::DOUBLE / count(*) AS share
FROM {{accident_rows}} a GROUP BY 1, 2
