-- The raw trips that pass and fail validation.
SELECT
    count(*) AS initial_records, count(*) FILTER (len(failures) = 0) AS valid_records,
    count(*) FILTER (len(failures) > 0) AS rejected_records,
    round((100000 * rejected_records::HUGEINT // nullif(initial_records, 0))::BIGINT * 0.001, 2)::DECIMAL(5, 2)
        AS rejection_rate_pct
FROM judged_trips
