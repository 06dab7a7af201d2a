-- Per delivery, the rows it shares with, adds to and withdraws from its month's first edition.
WITH first_rows AS (
    SELECT year, month, trips_raw AS trip, count(*) AS first_copies FROM trips_raw GROUP BY ALL
), later_rows AS (
    SELECT year, month, delivered_at, trip, count(*) AS copies
    FROM (
        SELECT year, month, delivered_at, struct_pack(*COLUMNS(* EXCLUDE (district_fee, delivered_at))) AS trip
        FROM trip_deliveries
    )
    GROUP BY ALL
), compared AS (
    SELECT
        year, month, delivered_at, sum(copies)::BIGINT AS size,
        sum(least(copies, coalesce(first_copies, 0)))::BIGINT AS unchanged
    FROM later_rows LEFT JOIN first_rows USING (year, month, trip)
    GROUP BY ALL
)
SELECT
    year, month, delivered_at, unchanged, size - unchanged AS added,
    (SELECT count(*) FROM trips_raw r WHERE r.year = c.year AND r.month = c.month) - unchanged AS removed
FROM compared c
