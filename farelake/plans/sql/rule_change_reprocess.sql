-- Per pickup month, the outcome of limiting trips to 100 miles and no longer testing the time of the request.
WITH rejudged AS (
    SELECT
        trip.*, pickup.borough AS pickup_borough, dropoff.borough AS dropoff_borough, len(failures) = 0 AS was_valid,
        len([rule FOR rule IN failures IF rule <> 'pickup_after_request']) = 0 AND trip_miles <= 100 AS is_valid
    FROM judged_trips trip
    LEFT JOIN zone_dimension pickup ON pickup.LocationID = trip.PULocationID
    LEFT JOIN zone_dimension dropoff ON dropoff.LocationID = trip.DOLocationID
), mart_groups AS (
    SELECT
        year, month,
        count_if(is_valid AND NOT was_valid) AS admitted, count_if(was_valid AND NOT is_valid) AS expelled,
        count_if(is_valid) AS valid, count_if(NOT is_valid) AS rejected,
        TRY_CAST(sum(total_amount) FILTER (is_valid) AS DECIMAL(12, 2)) AS revenue
    FROM rejudged
    GROUP BY year, month, trip_date, pickup_borough, dropoff_borough
)
SELECT
    year, month, sum(admitted)::BIGINT AS admitted, sum(expelled)::BIGINT AS expelled,
    sum(valid)::BIGINT AS silver_records, sum(rejected)::BIGINT AS rejected_records,
    sum(valid)::BIGINT AS borough_trips, coalesce(sum(revenue), 0)::DECIMAL(22, 2) AS borough_revenue
FROM mart_groups
GROUP BY year, month
