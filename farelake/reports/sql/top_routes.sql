-- Each month's ten busiest routes.
SELECT
    year, month,
    (row_number() OVER (PARTITION BY year, month ORDER BY sum(trip_count) DESC, PULocationID, DOLocationID))::INTEGER
        AS position,
    PULocationID, DOLocationID, pickup_zone, dropoff_zone,
    sum(trip_count)::BIGINT AS trips, sum(total_revenue)::DECIMAL(22, 2) AS total_revenue
FROM gold_daily_zone
GROUP BY year, month, PULocationID, DOLocationID, pickup_zone, dropoff_zone
QUALIFY position <= 10
