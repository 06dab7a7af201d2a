-- The accepted borough summaries.
SELECT
    field['trip_date'].calendar_day AS trip_date,
    field['day_of_week'].text AS day_of_week,
    field['is_weekend'].text AS is_weekend,
    field['pickup_borough'].text AS pickup_borough,
    field['dropoff_borough'].text AS dropoff_borough,
    field['trip_count'].whole AS trip_count,
    field['total_revenue'].amount AS total_revenue,
    field['total_fare'].amount AS total_fare,
    field['total_tips'].amount AS total_tips,
    field['total_driver_pay'].amount AS total_driver_pay,
    field['total_distance'].amount AS total_distance,
    field['avg_trip_distance'].amount::DECIMAL(10, 2) AS avg_trip_distance,
    field['avg_trip_duration'].amount::DECIMAL(10, 2) AS avg_trip_duration,
    field['avg_fare_per_trip'].amount::DECIMAL(10, 2) AS avg_fare_per_trip,
    field['year'].whole AS year,
    field['month'].whole AS month
FROM accepted_records
WHERE folder = 'daily_borough'
