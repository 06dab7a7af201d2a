-- One row of totals for each of the three marts.
WITH mart_rows AS (
    SELECT 'daily_borough' AS table_name, trip_date, trip_count, total_revenue FROM gold_daily_borough
    UNION ALL SELECT 'daily_zone', trip_date, trip_count, total_revenue FROM gold_daily_zone
    UNION ALL SELECT 'daily_service', trip_date, trip_count, total_revenue FROM gold_daily_service
)
SELECT
    table_name, count(trip_date) AS records, column_count, coalesce(sum(trip_count), 0)::BIGINT AS trips,
    sum(total_revenue)::DECIMAL(22, 2) AS total_revenue, min(trip_date) AS first_date, max(trip_date) AS last_date
FROM (VALUES ('daily_borough', 16), ('daily_zone', 19), ('daily_service', 14)) marts(table_name, column_count)
LEFT JOIN mart_rows USING (table_name)
GROUP BY table_name, column_count
