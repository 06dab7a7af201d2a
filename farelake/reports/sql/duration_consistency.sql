-- The valid trips whose reported duration is missing, not positive, or over a minute off the time between their ends.
SELECT
    hvfhs_license_num, year, month, count(*) AS trips,
    count(*) FILTER (trip_time_seconds IS NULL) AS missing,
    count(*) FILTER (trip_time_seconds <= 0) AS not_positive,
    count(*) FILTER (trip_time_seconds > 0
        AND abs(trip_time_seconds - (epoch_us(dropoff_datetime) - epoch_us(pickup_datetime)) // 1000000) > 60)
        AS conflicting,
    round((100000 * (missing + not_positive + conflicting) // trips) * 0.001, 2)::DECIMAL(5, 2) AS doubtful_pct
FROM silver_trips
GROUP BY hvfhs_license_num, year, month
