-- The staged records that can be loaded, each with a map from column name to converted value.
SELECT
    record_id, folder,
    map_from_entries(list((column_name, struct_pack(text, calendar_day, whole, amount)))) AS field
FROM staged_values
GROUP BY record_id, folder
HAVING NOT bool_or(unreadable OR fails)
