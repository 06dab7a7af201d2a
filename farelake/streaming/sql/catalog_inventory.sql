-- The rows per month of the seven batch tables and the two streamed ones.
WITH stored AS (
    SELECT 'bronze.trips' AS name, year, month FROM trips_raw
    UNION ALL SELECT unnest(['bronze.zones', 'silver.zones']), NULL, NULL FROM zone_lookup
    UNION ALL SELECT unnest(['silver.trips', 'stream.trips']), year, month FROM silver_trips
    UNION ALL SELECT 'gold.daily_borough', year, month FROM gold_daily_borough
    UNION ALL SELECT 'gold.daily_zone', year, month FROM gold_daily_zone
    UNION ALL SELECT 'gold.daily_service', year, month FROM gold_daily_service
    UNION ALL SELECT 'stream.quarantine', year, month FROM quarantine_trips
), names AS (
    SELECT unnest([
        'bronze.trips', 'bronze.zones', 'silver.trips', 'silver.zones',
        'gold.daily_borough', 'gold.daily_zone', 'gold.daily_service', 'stream.trips', 'stream.quarantine'
    ]) AS name
)
SELECT
    split_part(names.name, '.', 1) AS layer, split_part(names.name, '.', 2) AS table_name, year, month,
    count(stored.name) AS records
FROM names LEFT JOIN stored ON stored.name = names.name
GROUP BY ALL
