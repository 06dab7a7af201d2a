-- Each company's share of the month's trips and revenue.
SELECT
    year, month, hvfhs_license_num, company, count(*) AS trips, sum(total_amount)::DECIMAL(22, 2) AS total_revenue,
    round((100000 * trips::HUGEINT // nullif(sum(trips) OVER market, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2)
        AS trip_share_pct,
    round((100000 * (100 * total_revenue)::HUGEINT
        // nullif((100 * sum(total_revenue) OVER market)::HUGEINT, 0))::BIGINT * 0.001, 2)::DECIMAL(18, 2)
        AS revenue_share_pct
FROM silver_trips LEFT JOIN licensees USING (hvfhs_license_num)
GROUP BY year, month, hvfhs_license_num, company
WINDOW market AS (PARTITION BY year, month)
