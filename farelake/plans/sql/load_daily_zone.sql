-- The accepted route summaries.
SELECT * EXCLUDE (record_id) FROM accepted_route_records
