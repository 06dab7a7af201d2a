-- Each month of the raw area after the latest delivery of 2026-04 has landed.
WITH landed AS (SELECT * FROM latest_deliveries WHERE year = 2026 AND month = 4)
SELECT year, month, count(*) AS records, min(pickup_datetime) AS first_pickup, max(pickup_datetime) AS last_pickup
FROM (SELECT * FROM trips_raw ANTI JOIN landed USING (year, month) UNION ALL BY NAME SELECT * FROM landed)
GROUP BY year, month
