-- The silver trips with the names of the zones at both ends.
SELECT
    trip.*,
    pickup.borough AS pickup_borough, pickup.zone AS pickup_zone, pickup.service_zone AS pickup_service_zone,
    dropoff.borough AS dropoff_borough, dropoff.zone AS dropoff_zone, dropoff.service_zone AS dropoff_service_zone
FROM silver_trips trip
LEFT JOIN zone_dimension pickup ON pickup.LocationID = trip.PULocationID
LEFT JOIN zone_dimension dropoff ON dropoff.LocationID = trip.DOLocationID
