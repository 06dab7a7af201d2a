-- Per rule, the rows that fail it, that fail it first, and that fail nothing else.
WITH rules(rule_name, position) AS (VALUES
    ('pickup_present', 1), ('dropoff_present', 2), ('pickup_zone_present', 3), ('dropoff_zone_present', 4),
    ('miles_range', 5), ('fare_range', 6), ('dropoff_after_pickup', 7), ('pickup_after_request', 8),
    ('license_known', 9)
)
SELECT
    rule_name, position, count(failures) AS failed, count(*) FILTER (failures[1] = rule_name) AS failed_first,
    count(*) FILTER (len(failures) = 1) AS failed_only
FROM rules
LEFT JOIN (SELECT unnest(failures) AS rule_name, failures FROM judged_trips) USING (rule_name)
GROUP BY rule_name, position
