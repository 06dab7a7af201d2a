-- Requests and match rates of 2024-01 against 2026-04.
WITH monthly(service, year, month, requests, matches, rate) AS (
    SELECT 'shared', * FROM insight_shared_matching UNION ALL SELECT 'wav', * FROM insight_wav_gap
)
SELECT
    services.service, coalesce(early.requests, 0) AS first_requests, coalesce(late.requests, 0) AS last_requests,
    early.rate AS first_rate_pct, late.rate AS last_rate_pct,
    round((100000 * (last_requests - first_requests)::HUGEINT
        // nullif(first_requests, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2) AS request_growth_pct,
    (late.rate - early.rate)::DECIMAL(5, 2) AS rate_change_points
FROM (VALUES ('shared'), ('wav')) services(service)
LEFT JOIN monthly early ON early.service = services.service AND early.year = 2024 AND early.month = 1
LEFT JOIN monthly late ON late.service = services.service AND late.year = 2026 AND late.month = 4
