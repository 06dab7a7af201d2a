-- The wait from request to pickup with and without a wheelchair request.
SELECT
    pickup_borough, year, count(*) FILTER (wav_request_flag) AS wav_requests,
    count(*) FILTER (wav_request_flag AND NOT wav_match_flag) AS wav_unmet,
    count(*) FILTER (NOT wav_request_flag) AS other_trips,
    avg(wait) FILTER (wav_request_flag) AS wav_wait_seconds,
    avg(wait) FILTER (NOT wav_request_flag) AS other_wait_seconds,
    wav_wait_seconds / nullif(other_wait_seconds, 0) AS wait_ratio
FROM (SELECT *, (epoch_us(pickup_datetime) - epoch_us(request_datetime)) // 1000000 AS wait FROM located_trips)
GROUP BY pickup_borough, year
