-- What shared riders paid against their route's mean solo fare of the month.
WITH solo AS (
    SELECT year, month, PULocationID, DOLocationID, avg(base_passenger_fare)::DOUBLE AS solo_fare
    FROM silver_trips
    WHERE NOT shared_request_flag
    GROUP BY ALL
)
SELECT
    year, month, shared_match_flag, count(*) AS requests, count(solo_fare) AS compared,
    (sum(base_passenger_fare) FILTER (solo_fare IS NOT NULL))::DECIMAL(22, 2) AS paid,
    sum(solo_fare) AS solo_value, paid::DOUBLE / nullif(solo_value, 0) AS price_ratio
FROM silver_trips LEFT JOIN solo USING (year, month, PULocationID, DOLocationID)
WHERE shared_request_flag
GROUP BY year, month, shared_match_flag
