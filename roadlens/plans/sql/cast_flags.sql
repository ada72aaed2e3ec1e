-- Crash flags as booleans.
SELECT raw_case AS ST_CASE, On_Nat_Highway_Sys AS NHS, Sch_Bus_Involved AS SCH_BUS FROM {{accident_rows}} a
