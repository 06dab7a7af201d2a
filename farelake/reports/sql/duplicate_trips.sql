-- The trips that were reported more than once.
SELECT
    hvfhs_license_num, request_datetime, pickup_datetime, dropoff_datetime, PULocationID, DOLocationID,
    count(*) AS copies, count(DISTINCT trip) AS versions, count(DISTINCT (year, month)) AS files
FROM (SELECT *, struct_pack(*COLUMNS(* EXCLUDE (year, month))) AS trip FROM trips_raw)
GROUP BY ALL
HAVING count(*) > 1
