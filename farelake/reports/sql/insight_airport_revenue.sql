-- Airport trips against the others.
SELECT
    is_airport_trip, sum(trip_count)::BIGINT AS total_trips, sum(total_revenue)::DECIMAL(22, 2) AS total_revenue,
    round((100000 * (100 * sum(total_revenue))::HUGEINT
        // nullif((100 * sum(sum(total_revenue)) OVER ())::HUGEINT, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS revenue_pct,
    avg(avg_fare_per_trip)::DOUBLE AS avg_fare, avg(avg_trip_distance)::DOUBLE AS avg_distance_miles
FROM gold_daily_zone
GROUP BY is_airport_trip
