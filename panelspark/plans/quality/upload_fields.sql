-- One row per field of every non-empty line of every upload, headers included.
WITH files AS (
    SELECT DISTINCT upload_id,
           regexp_split_to_array(regexp_replace(body, '^\x{FEFF}', ''), '\r?\n') AS lines
    FROM upload_files
),
lines AS (
    SELECT upload_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM files
),
split AS (
    SELECT *, regexp_extract_all(line || ',', '( *"(?:[^"]|"")*" *|[^,]*),', 1) AS fields
    FROM lines
    WHERE line <> ''
),
fields AS (
    SELECT upload_id, line_no, line, len(fields) AS width,
           generate_subscripts(fields, 1)::INT AS position, trim(unnest(fields), ' ') AS raw
    FROM split
)
SELECT * EXCLUDE (raw),
       if(raw LIKE '"%"', trim(replace(raw[2:-2], '""', '"'), ' '), raw) AS field
FROM fields
