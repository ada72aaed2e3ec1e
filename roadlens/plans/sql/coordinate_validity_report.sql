-- Crash coordinates classified per year.
SELECT Year, CASE
    WHEN LATITUDE IS NULL OR LONGITUD IS NULL THEN 'missing'
    WHEN LATITUDE IN ('77.7777', '88.8888', '99.9999', '88888888') OR LONGITUD IN ('777.7777', '888.8888', '999.9999', '999.99999') THEN 'sentinel'
    WHEN NOT regexp_full_match(trim(LATITUDE), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      OR NOT regexp_full_match(trim(LONGITUD), '[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)')
      OR abs(CAST(LATITUDE AS DOUBLE)) > 90 OR abs(CAST(LONGITUD AS DOUBLE)) > 180 THEN 'invalid'
    ELSE 'valid' END AS status, count(*) AS crashes
FROM {{crash_facts}} f GROUP BY 1, 2
