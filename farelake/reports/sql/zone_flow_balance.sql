-- Departures and arrivals per zone and hour of day.
SELECT
    LocationID, hour_of_day, count(*) FILTER (inflow < 0) AS departures, count(*) FILTER (inflow > 0) AS arrivals,
    sum(inflow)::BIGINT AS net_inflow
FROM (
    SELECT PULocationID AS LocationID, pickup_hour AS hour_of_day, -1 AS inflow FROM silver_trips
    UNION ALL SELECT DOLocationID, hour(dropoff_datetime)::INTEGER, 1 FROM silver_trips
)
GROUP BY ALL
