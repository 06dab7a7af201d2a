-- The silver trips per pickup month and in total.
SELECT year, month, count(*) AS records FROM silver_trips GROUP BY GROUPING SETS ((year, month), ()) ORDER BY year, month
