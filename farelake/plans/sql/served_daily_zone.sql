-- The rows of the route mart whose names fit the serving table.
SELECT * FROM gold_daily_zone
WHERE greatest(0, length(pickup_zone), length(dropoff_zone)) <= 100
    AND greatest(0, length(pickup_borough), length(dropoff_borough)) <= 50
    AND greatest(0, length(pickup_service_zone), length(dropoff_service_zone)) <= 50
