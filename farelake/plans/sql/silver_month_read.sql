-- The daily trips, pickup zones and revenue of 2026-04.
SELECT
    trip_date, count(*) AS trips, count(DISTINCT PULocationID) AS pickup_zones,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM silver_trips
WHERE year = 2026 AND month = 4
GROUP BY trip_date
