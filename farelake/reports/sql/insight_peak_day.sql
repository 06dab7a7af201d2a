-- The days of the week by revenue.
SELECT
    day_of_week, sum(trip_count)::BIGINT AS total_trips, sum(total_revenue)::DECIMAL(22, 2) AS total_revenue,
    avg(avg_fare_per_trip)::DOUBLE AS avg_fare,
    round((100000 * (100 * sum(total_revenue))::HUGEINT
        // nullif((100 * sum(sum(total_revenue)) OVER ())::HUGEINT, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS revenue_share_pct
FROM gold_daily_borough
GROUP BY day_of_week
ORDER BY 3 DESC NULLS LAST
