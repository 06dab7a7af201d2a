-- The zone ids that valid trips use but the zone list lacks.
SELECT side, LocationID, count(*) AS trips, min(trip_date) AS first_date, max(trip_date) AS last_date
FROM (
    SELECT trip_date, unnest(['pickup', 'dropoff']) AS side, unnest([PULocationID, DOLocationID]) AS LocationID
    FROM silver_trips
)
ANTI JOIN zone_lookup USING (LocationID)
GROUP BY side, LocationID
