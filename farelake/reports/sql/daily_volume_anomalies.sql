-- The days from 2024-02-26 to 2026-04-30 that lie over three deviations from the eight weeks before.
WITH daily AS (
    SELECT [pickup_borough] AS borough, trip_date, count(*) AS trips FROM enrich_trips GROUP BY ALL
), tested AS (
    SELECT borough, unnest(generate_series(DATE '2024-02-26', DATE '2026-04-30', INTERVAL 1 DAY))::DATE AS tested_day
    FROM (SELECT DISTINCT borough FROM daily)
), weeks AS (
    SELECT borough, tested_day, weeks_back, tested_day - 7 * weeks_back::INTEGER AS trip_date
    FROM (SELECT *, unnest(range(9)) AS weeks_back FROM tested)
), compared AS (
    SELECT
        borough[1] AS pickup_borough, tested_day,
        coalesce(sum(trips) FILTER (weeks_back = 0), 0) AS actual,
        coalesce(sum(trips) FILTER (weeks_back > 0), 0) AS total,
        stddev_pop(coalesce(trips, 0)) FILTER (weeks_back > 0) AS deviation,
        coalesce(sum(trips * trips) FILTER (weeks_back > 0), 0) AS squares
    FROM weeks LEFT JOIN daily USING (borough, trip_date)
    GROUP BY borough, tested_day
)
SELECT
    pickup_borough, tested_day AS trip_date, actual::BIGINT AS trips, total / 8 AS expected_trips, deviation,
    if(8 * actual > total, 'high', 'low') AS side
FROM compared
WHERE abs(8 * actual - total) > 24 AND (8 * actual - total) * (8 * actual - total) > 9 * (8 * squares - total * total)
