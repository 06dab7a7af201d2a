-- Means over single trips, by borough, weekday and airport flag.
SELECT
    dimension, member, count(*) AS trips, avg(total_amount)::DOUBLE AS avg_fare,
    avg(trip_miles)::DOUBLE AS avg_distance, avg(trip_duration_minutes)::DOUBLE AS avg_duration
FROM (
    SELECT
        *, unnest(['pickup_borough', 'day_of_week', 'is_airport_trip']) AS dimension,
        unnest([pickup_borough, day_of_week, is_airport_trip::VARCHAR]) AS member
    FROM enrich_trips
)
GROUP BY dimension, member
