-- Average driver height and weight per decade of the source file.
SELECT CAST(file_year - file_year % 10 AS INTEGER) AS decade, count(DR_HGT) AS drivers_with_height, avg(DR_HGT) AS mean_height,
       count(DR_WGT) AS drivers_with_weight, avg(DR_WGT) AS mean_weight
FROM {{vehicles}} v GROUP BY 1
