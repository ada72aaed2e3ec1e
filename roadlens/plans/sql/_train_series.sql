(SELECT State, Year, Fatals FROM (
   SELECT s.*, row_number() OVER (PARTITION BY State ORDER BY Year DESC) AS back, count(*) OVER (PARTITION BY State) AS n
   FROM {{series}} s) t WHERE n >= 6 AND back > 3)
