-- Monthly requests for wheelchair-accessible vehicles, and how many were met.
SELECT
    year, month,
    sum(if(wav_request_flag, trip_count, 0))::BIGINT AS wav_requests,
    sum(if(wav_request_flag, wav_matched_count, 0))::BIGINT AS wav_matched,
    round((100000 * wav_matched::HUGEINT // nullif(wav_requests, 0))::BIGINT * 0.001, 2)::DECIMAL(5, 2)
        AS match_rate_pct
FROM gold_daily_service
GROUP BY year, month
ORDER BY year, month
