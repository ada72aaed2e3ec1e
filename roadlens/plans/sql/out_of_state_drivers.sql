-- Share of vehicles whose driver's licence state differs from the crash state.
SELECT a.State, count(*) AS vehicles, count(*) FILTER (WHERE v.L_STAT <> a.State) AS out_of_state,
       (count(*) FILTER (WHERE v.L_STAT <> a.State))::DOUBLE / count(*) AS share
FROM {{accident_rows}} a JOIN {{vehicles}} v ON a.Case_Number = v.UNIQ_ID
WHERE v.VEH_NO IS NOT NULL AND v.L_STAT <> 'Unknown'
GROUP BY a.State
