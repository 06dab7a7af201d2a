-- Demand, the mean of the daily durations, and revenue per pickup borough.
SELECT
    pickup_borough, sum(trip_count)::BIGINT AS total_demand, avg(avg_trip_duration)::DOUBLE AS avg_duration_mins,
    sum(total_revenue)::DECIMAL(22, 2) AS total_revenue
FROM gold_daily_borough
GROUP BY pickup_borough
ORDER BY total_demand DESC
