(
WITH s AS (SELECT * FROM {{@1}} x),
d AS (SELECT State, Year, Fatals, Fatals - lag(Fatals) OVER (PARTITION BY State ORDER BY Year) AS diff FROM s),
st AS (SELECT State, count(*) AS n, max(Year) AS last, arg_max(Fatals, Year) AS y, avg(diff) AS c,
              coalesce(stddev_samp(diff), 0) AS sd FROM d GROUP BY State)
SELECT State, CAST(h AS INTEGER) AS h, CAST(last + h AS INTEGER) AS Year,
       CASE WHEN n >= 3 THEN y + h * c ELSE y END AS value,
       CASE WHEN n >= 3 THEN sd * sqrt(h) END AS std_error,
       CASE WHEN n >= 3 THEN y + h * c - 1.6448536269514722 * sd * sqrt(h) END AS lower,
       CASE WHEN n >= 3 THEN y + h * c + 1.6448536269514722 * sd * sqrt(h) END AS upper
FROM st, range(1, 4) AS r(h)
)
