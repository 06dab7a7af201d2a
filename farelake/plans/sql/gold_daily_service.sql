-- The mart per day and pair of request flags. Averages are rounded to six places, then to two.
SELECT
    trip_date, day_of_week, is_weekend, shared_request_flag, wav_request_flag, count(*) AS trip_count,
    TRY_CAST(sum(total_amount) AS DECIMAL(12, 2)) AS total_revenue,
    round(round((100000 * (100 * sum(total_amount))::HUGEINT // count(total_amount))::BIGINT
        * 0.0000001, 6), 2)::DECIMAL(10, 2) AS avg_fare_per_trip,
    count(*) FILTER (shared_match_flag) AS shared_matched_count,
    count(*) FILTER (wav_match_flag) AS wav_matched_count,
    round(round((100000 * (100 * sum(trip_miles))::HUGEINT // count(trip_miles))::BIGINT
        * 0.0000001, 6), 2)::DECIMAL(10, 2) AS avg_trip_distance,
    round(round((100000 * (100 * sum(trip_duration_minutes))::HUGEINT // count(trip_duration_minutes))::BIGINT
        * 0.0000001, 6), 2)::DECIMAL(10, 2) AS avg_trip_duration,
    year, month
FROM silver_trips
GROUP BY ALL
