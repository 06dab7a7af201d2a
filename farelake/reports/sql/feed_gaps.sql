-- The runs of days from 2024-01-01 to 2026-04-30 without a valid trip, per license.
WITH calendar AS (
    SELECT unnest(['HV0002', 'HV0003', 'HV0004', 'HV0005']) AS hvfhs_license_num, moment::DATE AS trip_date
    FROM generate_series(DATE '2024-01-01', DATE '2026-04-30', INTERVAL 1 DAY) moments(moment)
), empty_days AS (
    SELECT *, trip_date - (row_number() OVER (PARTITION BY hvfhs_license_num ORDER BY trip_date))::INTEGER AS run
    FROM calendar ANTI JOIN silver_trips USING (hvfhs_license_num, trip_date)
)
SELECT hvfhs_license_num, min(trip_date) AS first_day, max(trip_date) AS last_day, count(*)::INTEGER AS days
FROM empty_days
GROUP BY hvfhs_license_num, run
