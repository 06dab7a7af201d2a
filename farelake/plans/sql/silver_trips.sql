-- The cleaned trips that fail no rule.
SELECT * EXCLUDE (raw, failures) FROM judged_trips WHERE len(failures) = 0
