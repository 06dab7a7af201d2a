-- One row per staged record and serving column: the field's text, its date or number, and whether it fails. The size
-- is the most characters of a text, or the most digits of an amount before its point.
WITH kinds(folder, kind, size, column_names) AS (VALUES
    ('daily_borough', 'date', NULL, ['trip_date']),
    ('daily_borough', 'text', NULL, ['day_of_week', 'is_weekend', 'pickup_borough', 'dropoff_borough']),
    ('daily_borough', 'whole', NULL, ['trip_count', 'year', 'month']),
    ('daily_borough', 'amount', 10, ['total_revenue', 'total_fare', 'total_tips', 'total_driver_pay', 'total_distance']),
    ('daily_borough', 'amount', 8, ['avg_trip_distance', 'avg_trip_duration', 'avg_fare_per_trip']),
    ('daily_zone', 'date', NULL, ['trip_date']),
    ('daily_zone', 'text', 10, ['is_airport_trip']),
    ('daily_zone', 'text', 100, ['pickup_zone', 'dropoff_zone']),
    ('daily_zone', 'text', 50, ['pickup_borough', 'dropoff_borough', 'pickup_service_zone', 'dropoff_service_zone']),
    ('daily_zone', 'whole', NULL, ['pulocationid', 'dolocationid', 'trip_count', 'year', 'month', 'day']),
    ('daily_zone', 'amount', 10, ['total_revenue', 'total_driver_pay']),
    ('daily_zone', 'amount', 8, ['avg_trip_distance', 'avg_trip_duration', 'avg_fare_per_trip']),
    ('daily_service', 'date', NULL, ['trip_date']),
    ('daily_service', 'text', 20, ['day_of_week']),
    ('daily_service', 'text', 10, ['is_weekend', 'shared_request_flag', 'wav_request_flag']),
    ('daily_service', 'whole', NULL, ['trip_count', 'shared_matched_count', 'wav_matched_count', 'year', 'month']),
    ('daily_service', 'amount', 10, ['total_revenue']),
    ('daily_service', 'amount', 8, ['avg_trip_distance', 'avg_trip_duration', 'avg_fare_per_trip'])
), objects AS (
    SELECT *, CASE WHEN json_valid(payload) AND regexp_matches(payload, '^\s*\{') THEN payload END AS object
    FROM staged_records
), fields AS (
    SELECT record_id, if(folder = 'daily_borough', key, lower(key)) AS column_name, any_value(value ->> '$') AS text
    FROM objects, json_each(object)
    GROUP BY ALL
), numbers AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(text, ' *-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)? *') THEN text END AS number
    FROM objects
    JOIN (SELECT folder, kind, size, unnest(column_names) AS column_name FROM kinds) USING (folder)
    LEFT JOIN fields USING (record_id, column_name)
)
SELECT
    record_id, folder, file_name, payload, object IS NULL AS unreadable, column_name, text,
    CASE WHEN regexp_full_match(text, ' *[0-9]{4}-[0-9]{2}-[0-9]{2} *') THEN TRY_CAST(text AS DATE) END AS calendar_day,
    TRY_CAST(TRY_CAST(number AS DECIMAL(19, 0)) AS BIGINT) AS whole,
    TRY_CAST(number AS DECIMAL(12, 2)) AS amount,
    text IS NOT NULL AND CASE kind
        WHEN 'text' THEN coalesce(length(text) > size, false)
        WHEN 'date' THEN calendar_day IS NULL
        WHEN 'whole' THEN whole IS NULL
        ELSE coalesce(abs(amount) >= pow(10, size), true)
    END AS fails
FROM numbers
