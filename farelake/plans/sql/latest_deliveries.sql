-- The rows of each month's latest delivery.
SELECT * FROM trip_deliveries QUALIFY delivered_at = max(delivered_at) OVER (PARTITION BY year, month)
