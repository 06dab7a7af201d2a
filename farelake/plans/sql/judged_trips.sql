-- Every raw row, as the struct "raw", beside its cleaned columns and the list of the rules that it fails.
WITH charges AS (
    SELECT
        trips_raw AS raw,
        coalesce(base_passenger_fare, 0) + coalesce(tolls, 0) + coalesce(bcf, 0) + coalesce(sales_tax, 0)
            + coalesce(congestion_surcharge, 0) + coalesce(airport_fee, 0) AS fare
    FROM trips_raw
), cleaned AS (
    SELECT
        raw.hvfhs_license_num, raw.dispatching_base_num, raw.originating_base_num,
        raw.request_datetime, raw.on_scene_datetime, raw.pickup_datetime, raw.dropoff_datetime,
        raw.PULocationID, raw.DOLocationID,
        TRY_CAST(coalesce(raw.trip_miles, 0)::VARCHAR AS DECIMAL(10, 2)) AS trip_miles,
        raw.trip_time AS trip_time_seconds,
        TRY_CAST(coalesce(raw.base_passenger_fare, 0)::VARCHAR AS DECIMAL(10, 2)) AS base_passenger_fare,
        TRY_CAST(coalesce(raw.tolls, 0)::VARCHAR AS DECIMAL(10, 2)) AS tolls,
        TRY_CAST(coalesce(raw.bcf, 0)::VARCHAR AS DECIMAL(10, 2)) AS bcf,
        TRY_CAST(coalesce(raw.sales_tax, 0)::VARCHAR AS DECIMAL(10, 2)) AS sales_tax,
        TRY_CAST(coalesce(raw.congestion_surcharge, 0)::VARCHAR AS DECIMAL(10, 2)) AS congestion_surcharge,
        TRY_CAST(coalesce(raw.airport_fee, 0)::VARCHAR AS DECIMAL(10, 2)) AS airport_fee,
        TRY_CAST(coalesce(raw.tips, 0)::VARCHAR AS DECIMAL(10, 2)) AS tips,
        TRY_CAST(coalesce(raw.driver_pay, 0)::VARCHAR AS DECIMAL(10, 2)) AS driver_pay,
        coalesce(raw.shared_request_flag = 'Y', false) AS shared_request_flag,
        coalesce(raw.shared_match_flag = 'Y', false) AS shared_match_flag,
        coalesce(raw.access_a_ride_flag = 'Y', false) AS access_a_ride_flag,
        coalesce(raw.wav_request_flag = 'Y', false) AS wav_request_flag,
        coalesce(raw.wav_match_flag = 'Y', false) AS wav_match_flag,
        raw.pickup_datetime::DATE AS trip_date,
        hour(raw.pickup_datetime)::INTEGER AS pickup_hour,
        coalesce(dayname(raw.pickup_datetime), 'Unknown') AS day_of_week,
        coalesce(isodow(raw.pickup_datetime) >= 6, false) AS is_weekend,
        TRY_CAST((raw.trip_time::DOUBLE / 60)::VARCHAR AS DECIMAL(10, 2)) AS trip_duration_minutes,
        TRY_CAST(fare::VARCHAR AS DECIMAL(10, 2)) AS total_fare,
        TRY_CAST((fare + coalesce(raw.tips, 0))::VARCHAR AS DECIMAL(10, 2)) AS total_amount,
        CASE WHEN raw.trip_time > 0
            THEN TRY_CAST((raw.trip_miles / (raw.trip_time::DOUBLE / 3600))::VARCHAR AS DECIMAL(10, 2))
        END AS avg_speed_mph,
        coalesce(raw.airport_fee > 0 OR isnan(raw.airport_fee), false) AS is_airport_trip,
        year(raw.pickup_datetime)::INTEGER AS year,
        month(raw.pickup_datetime)::INTEGER AS month,
        day(raw.pickup_datetime)::INTEGER AS day,
        raw
    FROM charges
)
SELECT *, flatten([
    if(pickup_datetime IS NOT NULL, [], ['pickup_present']),
    if(dropoff_datetime IS NOT NULL, [], ['dropoff_present']),
    if(PULocationID IS NOT NULL, [], ['pickup_zone_present']),
    if(DOLocationID IS NOT NULL, [], ['dropoff_zone_present']),
    if(trip_miles BETWEEN 0 AND 500, [], ['miles_range']),
    if(base_passenger_fare BETWEEN 0 AND 10000, [], ['fare_range']),
    if(dropoff_datetime > pickup_datetime, [], ['dropoff_after_pickup']),
    if(pickup_datetime >= request_datetime, [], ['pickup_after_request']),
    if(hvfhs_license_num IN ('HV0002', 'HV0003', 'HV0004', 'HV0005'), [], ['license_known'])
]) AS failures
FROM cleaned
