-- Fatality rate by ten-year age band and sex.
SELECT CASE WHEN AGE IS NULL THEN 'unknown' WHEN AGE >= 100 THEN '100+'
            ELSE CAST(AGE - AGE % 10 AS VARCHAR) || '-' || CAST(AGE - AGE % 10 + 9 AS VARCHAR) END AS age_band,
       SEX AS Sex, count(*) AS persons, CAST(sum(FATAL) AS BIGINT) AS deaths, sum(FATAL)::DOUBLE / count(*) AS rate
FROM {{persons}} p
GROUP BY 1, 2
