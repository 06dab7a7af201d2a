-- Valid and rejected trips per pickup day once all files have arrived.
SELECT
    trip_date,
    count(*) FILTER (len(failures) = 0) AS valid_records,
    count(*) FILTER (len(failures) > 0) AS rejected_records,
    (sum(total_amount) FILTER (len(failures) = 0))::DECIMAL(22, 2) AS total_revenue
FROM judged_trips
GROUP BY trip_date
