-- The rows in each stored output. The serving load skips route rows whose names are too long.
SELECT 'bronze' AS layer, 'trips' AS table_name, count(*) AS records FROM trips_raw
UNION ALL SELECT 'silver', 'trips', count(*) FROM silver_trips
UNION ALL SELECT unnest(['bronze', 'silver']), 'zones', count(*) FROM zone_lookup
UNION ALL SELECT unnest(['gold', 'export']), table_name, records FROM mart_figures
UNION ALL SELECT 'serving', table_name, records FROM mart_figures WHERE table_name <> 'daily_zone'
UNION ALL SELECT 'serving', 'daily_zone', count(*) FROM served_daily_zone
