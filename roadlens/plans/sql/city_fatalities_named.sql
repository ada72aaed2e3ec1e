-- Crashes and deaths per state and city code, named from the city list.
SELECT f.State, f.CITY, coalesce(g.city_name, 'Unlisted') AS city_name, count(*) AS crashes, CAST(sum(Deaths) AS BIGINT) AS Fatals
FROM {{crash_facts}} f
LEFT JOIN (SELECT STATE, CITY, min(trim(CITY_NAME)) AS city_name FROM geo_city GROUP BY STATE, CITY) g
  ON g.STATE = f.STATE_CODE AND g.CITY = f.CITY
WHERE f.CITY IS DISTINCT FROM '0'
GROUP BY 1, 2, 3
