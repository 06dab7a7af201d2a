-- The rows of each file by the months between their pickup and the file's month.
SELECT
    raw.year, raw.month, datediff('month', trip_date, make_date(raw.year, raw.month, 1))::INTEGER AS months_late,
    count(*) AS records, count(*) FILTER (len(failures) = 0) AS valid_records
FROM judged_trips
GROUP BY ALL
