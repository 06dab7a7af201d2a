-- The components of revenue by borough, month, year and in all.
SELECT
    CASE grouping(year, month, pickup_borough)
        WHEN 0 THEN 'borough' WHEN 1 THEN 'month' WHEN 3 THEN 'year' ELSE 'all'
    END AS level,
    year, month, pickup_borough, count(*) AS trips,
    sum(base_passenger_fare)::DECIMAL(22, 2) AS base_passenger_fare,
    sum(tolls)::DECIMAL(22, 2) AS tolls,
    sum(bcf)::DECIMAL(22, 2) AS bcf,
    sum(sales_tax)::DECIMAL(22, 2) AS sales_tax,
    sum(congestion_surcharge)::DECIMAL(22, 2) AS congestion_surcharge,
    sum(airport_fee)::DECIMAL(22, 2) AS airport_fee,
    sum(tips)::DECIMAL(22, 2) AS tips,
    sum(driver_pay)::DECIMAL(22, 2) AS driver_pay,
    sum(total_amount)::DECIMAL(22, 2) AS total_amount
FROM located_trips
GROUP BY ROLLUP (year, month, pickup_borough)
HAVING count(*) > 0
