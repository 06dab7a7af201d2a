-- The mart per day and pair of boroughs. Averages are rounded to six places, then to two.
SELECT
    trip_date, day_of_week, is_weekend, pickup_borough, dropoff_borough, count(*) AS trip_count,
    TRY_CAST(sum(total_amount) AS DECIMAL(12, 2)) AS total_revenue,
    TRY_CAST(sum(total_fare) AS DECIMAL(12, 2)) AS total_fare,
    TRY_CAST(sum(tips) AS DECIMAL(12, 2)) AS total_tips,
    TRY_CAST(sum(driver_pay) AS DECIMAL(12, 2)) AS total_driver_pay,
    TRY_CAST(sum(trip_miles) AS DECIMAL(12, 2)) AS total_distance,
    round(round((100000 * (100 * sum(trip_miles))::HUGEINT // count(trip_miles))::BIGINT
        * 0.0000001, 6), 2)::DECIMAL(10, 2) AS avg_trip_distance,
    round(round((100000 * (100 * sum(trip_duration_minutes))::HUGEINT // count(trip_duration_minutes))::BIGINT
        * 0.0000001, 6), 2)::DECIMAL(10, 2) AS avg_trip_duration,
    round(round((100000 * (100 * sum(total_amount))::HUGEINT // count(total_amount))::BIGINT
        * 0.0000001, 6), 2)::DECIMAL(10, 2) AS avg_fare_per_trip,
    year, month
FROM located_trips
GROUP BY ALL
