-- Each file month of bronze once all files have arrived.
SELECT
    year, month, count(*) AS records, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup,
    sum(trip_time)::BIGINT AS total_trip_time
FROM trips_raw
GROUP BY year, month
