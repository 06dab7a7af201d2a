-- The mart per day, route and airport flag. Averages are rounded to six places, then to two.
SELECT
    trip_date, PULocationID, DOLocationID, is_airport_trip, count(*) AS trip_count,
    TRY_CAST(sum(total_amount) AS DECIMAL(12, 2)) AS total_revenue,
    round(round((100000 * (100 * sum(trip_miles))::HUGEINT // count(trip_miles))::BIGINT
        * 0.0000001, 6), 2)::DECIMAL(10, 2) AS avg_trip_distance,
    round(round((100000 * (100 * sum(trip_duration_minutes))::HUGEINT // count(trip_duration_minutes))::BIGINT
        * 0.0000001, 6), 2)::DECIMAL(10, 2) AS avg_trip_duration,
    round(round((100000 * (100 * sum(total_amount))::HUGEINT // count(total_amount))::BIGINT
        * 0.0000001, 6), 2)::DECIMAL(10, 2) AS avg_fare_per_trip,
    TRY_CAST(sum(driver_pay) AS DECIMAL(12, 2)) AS total_driver_pay,
    pickup_zone, pickup_borough, pickup_service_zone, dropoff_zone, dropoff_borough, dropoff_service_zone,
    year, month, day
FROM located_trips
GROUP BY ALL
