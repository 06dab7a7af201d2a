-- Trips per day in each month of the year, against those of the whole reporting period.
WITH daily AS (
    SELECT month, trip_date, count(*) AS day_trips
    FROM silver_trips
    WHERE trip_date BETWEEN DATE '2024-01-01' AND DATE '2026-04-30'
    GROUP BY ALL
)
SELECT
    month, count(*) AS days, sum(day_trips)::BIGINT AS trips, avg(day_trips) AS trips_per_day,
    100 * avg(day_trips) / (SELECT avg(day_trips) FROM daily) AS seasonal_index
FROM daily
GROUP BY month
ORDER BY month
