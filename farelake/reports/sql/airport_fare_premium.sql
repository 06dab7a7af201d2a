-- The mean amount of airport trips against other trips, per month.
SELECT
    year, month,
    count(*) FILTER (is_airport_trip) AS airport_trips, count(*) FILTER (NOT is_airport_trip) AS other_trips,
    (avg(total_amount) FILTER (is_airport_trip))::DOUBLE AS airport_avg_amount,
    (avg(total_amount) FILTER (NOT is_airport_trip))::DOUBLE AS other_avg_amount,
    airport_avg_amount / nullif(other_avg_amount, 0) AS premium_ratio
FROM silver_trips
GROUP BY year, month
