-- The wait from request to the vehicle's arrival, per pickup zone.
WITH waits AS (
    SELECT *, CASE WHEN on_scene_datetime >= request_datetime
        THEN (epoch_us(on_scene_datetime) - epoch_us(request_datetime)) // 1000000
    END AS wait
    FROM located_trips
)
SELECT
    PULocationID, pickup_borough, pickup_zone, count(*) AS trips, count(wait) AS timed_trips,
    avg(wait) AS mean_wait_seconds,
    list(wait ORDER BY wait NULLS LAST)[(timed_trips + 1) // 2] AS median_wait_seconds,
    list(wait ORDER BY wait NULLS LAST)[(9 * timed_trips + 9) // 10] AS p90_wait_seconds
FROM waits
GROUP BY PULocationID, pickup_borough, pickup_zone
