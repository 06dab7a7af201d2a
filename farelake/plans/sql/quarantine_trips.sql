-- The raw rows that fail a rule, with the rules they fail.
SELECT raw.*, array_to_string(failures, ',') AS failed_rules FROM judged_trips WHERE len(failures) > 0
