-- Each borough's month against the same month a year before.
WITH monthly AS (
    SELECT pickup_borough, year, month, sum(trip_count)::BIGINT AS trips, sum(total_revenue)::DECIMAL(22, 2) AS revenue
    FROM gold_daily_borough
    GROUP BY ALL
)
SELECT
    now.pickup_borough, now.year, now.month, now.trips, earlier.trips AS prior_trips,
    now.revenue AS total_revenue, earlier.revenue AS prior_revenue,
    round((100000 * (now.trips - prior_trips)::HUGEINT // nullif(prior_trips, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2)
        AS trip_growth_pct,
    round((100000 * (100 * (total_revenue - prior_revenue))::HUGEINT
        // nullif((100 * prior_revenue)::HUGEINT, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS revenue_growth_pct
FROM monthly now
LEFT JOIN monthly earlier
    ON earlier.pickup_borough IS NOT DISTINCT FROM now.pickup_borough
    AND earlier.year = now.year - 1 AND earlier.month = now.month
