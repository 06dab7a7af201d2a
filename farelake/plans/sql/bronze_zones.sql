-- The rows of the zone CSV file after its header.
WITH split AS (
    SELECT [
        nullif(if(field LIKE '"%"', replace(field[2:-2], '""', '"'), field), '')
        FOR field IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)
    ] AS fields
    FROM zone_file_lines
    WHERE regexp_matches(line, '[^\x00-\x20]')
    QUALIFY row_number() OVER (ORDER BY line_no) > 1
)
SELECT
    CASE WHEN regexp_full_match(fields[1], ' *[+-]?[0-9]+ *') THEN TRY_CAST(fields[1] AS INTEGER) END AS LocationID,
    fields[2] AS Borough, fields[3] AS "Zone", fields[4] AS service_zone
FROM split
