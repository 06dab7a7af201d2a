-- The accepted route summaries, with their record ids.
SELECT
    field['trip_date'].calendar_day AS trip_date,
    field['pulocationid'].whole AS pulocationid,
    field['dolocationid'].whole AS dolocationid,
    field['is_airport_trip'].text AS is_airport_trip,
    field['trip_count'].whole AS trip_count,
    field['total_revenue'].amount AS total_revenue,
    field['avg_trip_distance'].amount::DECIMAL(10, 2) AS avg_trip_distance,
    field['avg_trip_duration'].amount::DECIMAL(10, 2) AS avg_trip_duration,
    field['avg_fare_per_trip'].amount::DECIMAL(10, 2) AS avg_fare_per_trip,
    field['total_driver_pay'].amount AS total_driver_pay,
    field['pickup_zone'].text AS pickup_zone,
    field['pickup_borough'].text AS pickup_borough,
    field['pickup_service_zone'].text AS pickup_service_zone,
    field['dropoff_zone'].text AS dropoff_zone,
    field['dropoff_borough'].text AS dropoff_borough,
    field['dropoff_service_zone'].text AS dropoff_service_zone,
    field['year'].whole AS year,
    field['month'].whole AS month,
    field['day'].whole AS day,
    record_id
FROM accepted_records
WHERE folder = 'daily_zone'
