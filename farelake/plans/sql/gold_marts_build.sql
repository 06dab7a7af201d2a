-- The rows and trips in each mart.
SELECT table_name, records, trips FROM mart_figures
