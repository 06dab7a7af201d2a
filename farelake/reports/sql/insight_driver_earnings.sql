-- The ten pairs of weekday and borough with the highest pay per trip.
SELECT
    day_of_week, pickup_borough, sum(total_driver_pay)::DECIMAL(22, 2) AS driver_earnings,
    sum(trip_count)::BIGINT AS total_trips,
    round(((1000 * driver_earnings)::HUGEINT // total_trips)::BIGINT * 0.001, 2)::DECIMAL(12, 2) AS earnings_per_trip
FROM gold_daily_borough
GROUP BY day_of_week, pickup_borough
ORDER BY earnings_per_trip DESC NULLS LAST, day_of_week, pickup_borough NULLS FIRST
LIMIT 10
