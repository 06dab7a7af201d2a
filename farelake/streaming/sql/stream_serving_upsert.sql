-- The latest accepted route summary per key.
SELECT * FROM accepted_route_records
QUALIFY record_id = max(record_id) OVER (PARTITION BY trip_date, pulocationid, dolocationid, is_airport_trip)
