-- Data lines and files per year of the accident-mart CSV export.
SELECT Year, count(*) AS rows, 1 AS files FROM {{accident_rows}} a GROUP BY Year
