-- Each route's speed by hour, against its speed over the whole day.
SELECT
    PULocationID, DOLocationID, pickup_hour, count(*) AS trips,
    3600 * sum(trip_miles)::DOUBLE / sum(trip_time_seconds) AS speed_mph,
    3600 * (sum(sum(trip_miles)) OVER route)::DOUBLE / sum(sum(trip_time_seconds)) OVER route AS route_speed_mph,
    speed_mph / route_speed_mph AS speed_ratio
FROM silver_trips
WHERE trip_miles > 0 AND trip_time_seconds > 0
GROUP BY PULocationID, DOLocationID, pickup_hour
WINDOW route AS (PARTITION BY PULocationID, DOLocationID)
