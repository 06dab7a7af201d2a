-- The most trips that a company has under way at one of a day's pickups.
WITH events AS (
    SELECT hvfhs_license_num, unnest([pickup_datetime, dropoff_datetime]) AS moment, unnest([1, -1]) AS change
    FROM silver_trips
), pickups AS (
    SELECT *, sum(change) OVER (PARTITION BY hvfhs_license_num ORDER BY moment) AS under_way
    FROM events
    QUALIFY change = 1
)
SELECT
    hvfhs_license_num, moment::DATE AS trip_date, count(*) AS trips, max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM pickups
GROUP BY ALL
