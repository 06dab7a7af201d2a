-- Per file month, the rows that carry the district fee and its finite total.
SELECT
    year, month, count(*) AS records, count(district_fee) AS fee_records,
    sum(district_fee) FILTER (isfinite(district_fee)) AS fee_total
FROM current_editions
GROUP BY year, month
