-- Each month's latest delivery, or its first edition if it has no delivery.
SELECT * FROM trips_raw ANTI JOIN trip_deliveries USING (year, month)
UNION ALL BY NAME
SELECT * FROM latest_deliveries
