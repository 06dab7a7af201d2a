-- Pickups, requests and revenue per wall-clock hour and zone.
SELECT
    date_trunc('hour', pickup_datetime) AS hour_start, PULocationID, count(*) AS trips,
    count(*) FILTER (shared_request_flag) AS shared_requests, count(*) FILTER (wav_request_flag) AS wav_requests,
    sum(total_amount)::DECIMAL(22, 2) AS total_revenue
FROM silver_trips
GROUP BY ALL
