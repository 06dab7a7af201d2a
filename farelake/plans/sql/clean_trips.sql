-- Every raw trip, typed and with its derived columns.
SELECT * EXCLUDE (raw, failures) FROM judged_trips
