-- The trips whose fare lies over 1.5 interquartile ranges outside their route's quartiles.
WITH quartiles AS (
    SELECT
        PULocationID, DOLocationID, count(*) AS route_trips,
        list_sort(list(base_passenger_fare))[(route_trips + 3) // 4] AS q1,
        list_sort(list(base_passenger_fare))[(3 * route_trips + 3) // 4] AS q3
    FROM silver_trips
    GROUP BY PULocationID, DOLocationID
)
SELECT
    hvfhs_license_num, pickup_datetime, PULocationID, DOLocationID, base_passenger_fare, q1, q3, route_trips,
    if(base_passenger_fare < q1, 'low', 'high') AS side
FROM silver_trips JOIN quartiles USING (PULocationID, DOLocationID)
WHERE route_trips >= 10 AND 2 * greatest(q1 - base_passenger_fare, base_passenger_fare - q3) > 3 * (q3 - q1)
