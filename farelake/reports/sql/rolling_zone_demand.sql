-- Each zone's daily trips with its trailing totals.
WITH daily AS (SELECT PULocationID, trip_date, count(*) AS trips FROM silver_trips GROUP BY ALL)
SELECT
    today.PULocationID, today.trip_date, today.trips,
    sum(if(today.trip_date - past.trip_date < 7, past.trips, 0))::BIGINT AS trips_7d,
    sum(past.trips)::BIGINT AS trips_28d,
    sum(if(today.trip_date - past.trip_date = 7, past.trips, 0))::BIGINT AS trips_week_before
FROM daily today
JOIN daily past ON past.PULocationID = today.PULocationID AND today.trip_date - past.trip_date BETWEEN 0 AND 27
GROUP BY ALL
