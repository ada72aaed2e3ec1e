-- Share of occupants killed by model-year decade.
SELECT CAST(my - my % 10 AS INTEGER) AS model_decade, count(*) AS occupants, CAST(sum(FATAL) AS BIGINT) AS deaths,
       sum(FATAL)::DOUBLE / count(*) AS rate
FROM (SELECT p.*, {{int|MOD_YEAR}} AS my FROM {{persons}} p WHERE VEH_NO <> '0') t
GROUP BY 1
