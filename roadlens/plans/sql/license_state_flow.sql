-- Vehicles and deaths per (licence state, crash state) over accident-vehicle rows with a vehicle.
SELECT v.L_STAT AS License_State, a.State, count(*) AS vehicles, CAST(sum(v.DEATHS) AS BIGINT) AS deaths
FROM {{accident_rows}} a JOIN {{vehicles}} v ON a.Case_Number = v.UNIQ_ID
WHERE v.VEH_NO IS NOT NULL
GROUP BY 1, 2
