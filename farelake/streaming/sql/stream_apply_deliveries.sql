-- The edition that each bronze month holds once all deliveries have arrived.
SELECT year, month, delivered_at, count(*) AS records, sum(trip_time)::BIGINT AS total_trip_time
FROM current_editions
GROUP BY ALL
