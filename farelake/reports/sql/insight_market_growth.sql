-- Monthly trips and revenue, and the growth in trips since the month before.
SELECT
    year, month, sum(trip_count)::BIGINT AS total_trips, sum(total_revenue)::DECIMAL(22, 2) AS total_revenue,
    lag(total_trips) OVER (ORDER BY year, month) AS prev_month_trips,
    round((100000 * (total_trips - prev_month_trips)::HUGEINT
        // nullif(prev_month_trips, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS growth_pct
FROM gold_daily_borough
GROUP BY year, month
ORDER BY year, month
