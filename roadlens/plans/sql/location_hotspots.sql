-- Crashes and deaths per 0.1-degree cell and year over valid coordinates, ranked within the year.
SELECT Year, lat_cell, lon_cell, crashes, Fatals, CAST(rank() OVER (PARTITION BY Year ORDER BY crashes DESC) AS INTEGER) AS rank
FROM (
  SELECT Year, round(TRY_CAST(LATITUDE AS DECIMAL(12,7)), 1) AS lat_cell, round(TRY_CAST(LONGITUD AS DECIMAL(12,7)), 1) AS lon_cell,
         count(*) AS crashes, CAST(sum(Deaths) AS BIGINT) AS Fatals
  FROM {{crash_facts}} f
  WHERE TRY_CAST(LATITUDE AS DECIMAL(12,7)) IS NOT NULL AND TRY_CAST(LONGITUD AS DECIMAL(12,7)) IS NOT NULL
    AND LATITUDE NOT IN ('77.7777', '88.8888', '99.9999', '88888888')
    AND LONGITUD NOT IN ('777.7777', '888.8888', '999.9999', '999.99999')
    AND abs(TRY_CAST(LATITUDE AS DECIMAL(12,7))) <= 90 AND abs(TRY_CAST(LONGITUD AS DECIMAL(12,7))) <= 180
  GROUP BY 1, 2, 3
) t
