-- Monthly requests for shared rides, and how many were met.
SELECT
    year, month,
    sum(if(shared_request_flag, trip_count, 0))::BIGINT AS shared_requests,
    sum(if(shared_request_flag, shared_matched_count, 0))::BIGINT AS shared_matched,
    round((100000 * shared_matched::HUGEINT // nullif(shared_requests, 0))::BIGINT * 0.001, 2)::DECIMAL(5, 2)
        AS match_rate_pct
FROM gold_daily_service
GROUP BY year, month
ORDER BY year, month
