-- Vehicle model years cleaned.
SELECT ST_CASE, MOD_YEAR, {{model_year|MOD_YEAR}} AS model_year FROM crash_vehicle
