-- Bronze holds the raw rows unchanged.
SELECT * FROM trips_raw
