-- The folder, rows and status of each month from 2024-01 to 2026-04.
WITH listed AS (SELECT (2024 + step // 12)::INTEGER AS year, (step % 12 + 1)::INTEGER AS month FROM range(28) t(step))
SELECT
    year, month, printf('year=%d/month=%02d', year, month) AS folder, coalesce(found, 0) AS records,
    if(found IS NULL, 'missing', 'landed') AS status
FROM listed
LEFT JOIN (SELECT year, month, count(*) AS found FROM trips_raw GROUP BY year, month) USING (year, month)
