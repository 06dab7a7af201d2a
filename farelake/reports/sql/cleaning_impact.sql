-- The values of valid trips that cleaning changes, per column.
WITH numbers AS (
    SELECT
        unnest(['trip_miles', 'base_passenger_fare', 'tolls', 'bcf', 'sales_tax', 'congestion_surcharge',
            'airport_fee', 'tips', 'driver_pay']) AS column_name,
        unnest([raw.trip_miles, raw.base_passenger_fare, raw.tolls, raw.bcf, raw.sales_tax, raw.congestion_surcharge,
            raw.airport_fee, raw.tips, raw.driver_pay]) AS received,
        unnest([trip_miles, base_passenger_fare, tolls, bcf, sales_tax, congestion_surcharge,
            airport_fee, tips, driver_pay]) AS cleaned,
        failures
    FROM (VALUES (0)) LEFT JOIN judged_trips ON len(failures) = 0
), flags AS (
    SELECT
        unnest(['shared_request_flag', 'shared_match_flag', 'access_a_ride_flag', 'wav_request_flag',
            'wav_match_flag']) AS column_name,
        unnest([raw.shared_request_flag, raw.shared_match_flag, raw.access_a_ride_flag, raw.wav_request_flag,
            raw.wav_match_flag]) AS received,
        failures
    FROM (VALUES (0)) LEFT JOIN judged_trips ON len(failures) = 0
)
SELECT
    column_name, count(failures) AS trips, count(failures) - count(received) AS defaulted,
    count(*) FILTER (received <> cleaned::VARCHAR::DOUBLE) AS rounded,
    count(received) FILTER (cleaned IS NULL) AS unreadable
FROM numbers
GROUP BY column_name
UNION ALL
SELECT column_name, count(failures), count(failures) - count(received), 0, count(*) FILTER (received NOT IN ('Y', 'N'))
FROM flags
GROUP BY column_name
