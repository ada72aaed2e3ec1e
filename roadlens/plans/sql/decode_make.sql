-- Vehicle make codes with their label by era.
SELECT raw_case AS ST_CASE, vy AS Y, raw_make AS code, MAKE AS label FROM {{vehicles}} v
