-- What each export holds, and how much of it the serving load skips. Only route rows can be skipped.
SELECT
    table_name, records, trips, coalesce(total_revenue, 0) AS revenue,
    if(table_name = 'daily_zone', records - (SELECT count(*) FROM served_daily_zone), 0) AS skipped_records,
    if(table_name = 'daily_zone', trips - (SELECT coalesce(sum(trip_count), 0) FROM served_daily_zone), 0)::BIGINT
        AS skipped_trips,
    if(table_name = 'daily_zone', revenue - (SELECT coalesce(sum(total_revenue), 0) FROM served_daily_zone), 0)
        ::DECIMAL(22, 2) AS skipped_revenue
FROM mart_figures
