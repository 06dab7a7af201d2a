-- The headline of each insight report.
WITH months AS (
    SELECT printf('%04d-%02d', year, month) AS label, total_revenue
    FROM insight_market_growth
    WHERE label BETWEEN '2024-01' AND '2026-04'
), candidates(finding, subject, value) AS (
    (
        SELECT 'best_earning', day_of_week || '/' || coalesce(pickup_borough, '(none)'), earnings_per_trip::DOUBLE
        FROM insight_driver_earnings
        ORDER BY earnings_per_trip DESC NULLS LAST, day_of_week, pickup_borough NULLS FIRST
        LIMIT 1
    )
    UNION ALL SELECT unnest(['lowest_revenue', 'highest_revenue']), label, total_revenue FROM months
    UNION ALL SELECT 'longest_trips', coalesce(pickup_borough, '(none)'), avg_duration_mins FROM insight_underserved_areas
    UNION ALL SELECT 'peak_day', day_of_week, total_trips FROM insight_peak_day
    UNION ALL SELECT 'airport_share', 'airport', revenue_pct FROM insight_airport_revenue WHERE is_airport_trip
    UNION ALL SELECT 'shared_match', '2026-04', match_rate_pct FROM insight_shared_matching WHERE (year, month) = (2026, 4)
    UNION ALL SELECT 'wav_match', '2026-04', match_rate_pct FROM insight_wav_gap WHERE (year, month) = (2026, 4)
)
SELECT * FROM candidates
WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY finding ORDER BY if(finding = 'lowest_revenue', value, -value), subject) = 1
