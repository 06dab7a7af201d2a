-- The accepted service summaries.
SELECT
    field['trip_date'].calendar_day AS trip_date,
    field['day_of_week'].text AS day_of_week,
    field['is_weekend'].text AS is_weekend,
    field['shared_request_flag'].text AS shared_request_flag,
    field['wav_request_flag'].text AS wav_request_flag,
    field['trip_count'].whole AS trip_count,
    field['total_revenue'].amount AS total_revenue,
    field['avg_fare_per_trip'].amount::DECIMAL(10, 2) AS avg_fare_per_trip,
    field['shared_matched_count'].whole AS shared_matched_count,
    field['wav_matched_count'].whole AS wav_matched_count,
    field['avg_trip_distance'].amount::DECIMAL(10, 2) AS avg_trip_distance,
    field['avg_trip_duration'].amount::DECIMAL(10, 2) AS avg_trip_duration,
    field['year'].whole AS year,
    field['month'].whole AS month
FROM accepted_records
WHERE folder = 'daily_service'
