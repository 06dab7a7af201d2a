-- The rejection rate of each monthly file, against a limit of 5%.
SELECT
    raw.year, raw.month, count(*) AS records, count(*) FILTER (len(failures) > 0) AS rejected_records,
    round((100000 * rejected_records::HUGEINT // nullif(records, 0))::BIGINT * 0.001, 2)::DECIMAL(5, 2)
        AS rejection_rate_pct,
    20 * rejected_records < records AS passed
FROM judged_trips
GROUP BY raw.year, raw.month
