-- The trips and revenue in every layer, per pickup month.
WITH entries AS (
    SELECT
        'bronze' AS layer, year(pickup_datetime)::INTEGER AS year, month(pickup_datetime)::INTEGER AS month,
        1 AS trips, NULL AS revenue
    FROM trips_raw
    UNION ALL SELECT 'rejected', year, month, 1, NULL FROM judged_trips WHERE len(failures) > 0
    UNION ALL SELECT 'silver', year, month, 1, total_amount FROM silver_trips
    UNION ALL SELECT 'borough', year, month, trip_count, total_revenue FROM gold_daily_borough
    UNION ALL SELECT 'zone', year, month, trip_count, total_revenue FROM gold_daily_zone
    UNION ALL SELECT 'service', year, month, trip_count, total_revenue FROM gold_daily_service
)
SELECT
    year, month,
    coalesce(sum(trips) FILTER (layer = 'bronze'), 0)::BIGINT AS bronze_records,
    coalesce(sum(trips) FILTER (layer = 'rejected'), 0)::BIGINT AS rejected_records,
    coalesce(sum(trips) FILTER (layer = 'silver'), 0)::BIGINT AS silver_records,
    coalesce(sum(trips) FILTER (layer = 'borough'), 0)::BIGINT AS borough_trips,
    coalesce(sum(trips) FILTER (layer = 'zone'), 0)::BIGINT AS zone_trips,
    coalesce(sum(trips) FILTER (layer = 'service'), 0)::BIGINT AS service_trips,
    coalesce(sum(revenue) FILTER (layer = 'silver'), 0)::DECIMAL(22, 2) AS silver_revenue,
    coalesce(sum(revenue) FILTER (layer = 'borough'), 0)::DECIMAL(22, 2) AS borough_revenue,
    coalesce(sum(revenue) FILTER (layer = 'zone'), 0)::DECIMAL(22, 2) AS zone_revenue,
    coalesce(sum(revenue) FILTER (layer = 'service'), 0)::DECIMAL(22, 2) AS service_revenue,
    bronze_records = rejected_records + silver_records
        AND borough_trips = silver_records AND borough_revenue = silver_revenue
        AND zone_trips = silver_records AND zone_revenue = silver_revenue
        AND service_trips = silver_records AND service_revenue = silver_revenue AS balanced
FROM entries
GROUP BY year, month
