-- Pay per trip and per hour driven, by borough, weekday and hour.
SELECT
    pickup_borough, day_of_week, pickup_hour, count(*) AS trips, sum(driver_pay)::DECIMAL(22, 2) AS driver_earnings,
    sum(trip_time_seconds)::BIGINT AS driven_seconds, driver_earnings::DOUBLE / trips AS pay_per_trip,
    3600 * driver_earnings::DOUBLE / driven_seconds AS pay_per_hour
FROM located_trips
WHERE driver_pay IS NOT NULL AND trip_time_seconds > 0
GROUP BY pickup_borough, day_of_week, pickup_hour
