-- Crash codes with their label (State).
SELECT raw_case AS ST_CASE, Year AS Y, raw_state AS code, State AS label FROM {{accident_rows}} a
