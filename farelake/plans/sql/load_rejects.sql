-- The staged records that cannot be loaded, with the columns at fault.
SELECT
    record_id, folder, file_name, if(unreadable, 'bad_payload', 'bad_value') AS reason,
    string_agg(column_name, ',' ORDER BY column_name) FILTER (fails) AS failed_columns, payload
FROM staged_values
WHERE unreadable OR fails
GROUP BY record_id, folder, file_name, unreadable, payload
