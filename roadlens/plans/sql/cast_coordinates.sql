-- Crash coordinates at fixed precision.
SELECT raw_case AS ST_CASE, Latitude AS latitude, Longitude AS longitude FROM {{accident_rows}} a
