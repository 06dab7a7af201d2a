-- The analysis columns of each valid trip, with its zone names.
SELECT
    trip_date, day_of_week, is_weekend, PULocationID, DOLocationID,
    shared_request_flag, shared_match_flag, wav_request_flag, wav_match_flag, is_airport_trip,
    total_amount, total_fare, trip_miles, trip_duration_minutes, driver_pay, tips,
    pickup_borough, pickup_zone, pickup_service_zone, dropoff_borough, dropoff_zone, dropoff_service_zone
FROM located_trips
