-- Trips and revenue per date and pickup zone, which clustering must not change.
SELECT trip_date, PULocationID, count(*) AS trips, sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM silver_trips
GROUP BY ALL
