WITH lines AS (
    SELECT DISTINCT upload_id, line_no, line, width FROM ${upload_fields} WHERE line_no > 1
),
headers AS (
    SELECT upload_id, width, count_if(required) AS n_required FROM ${upload_columns} GROUP BY ALL
),
contents AS (
    SELECT upload_id, line_no,
           bool_or(NOT missing AND value IS NULL) AS malformed,
           max(value) FILTER (column_name = 'client_nr') AS client_nr,
           max(value) FILTER (column_name = 'yearmonth') AS yearmonth
    FROM ${upload_values}
    GROUP BY ALL
)
SELECT upload_id, line_no, line,
       CASE WHEN n_required IS DISTINCT FROM 10 THEN 'header'
            WHEN lines.width <> headers.width THEN 'field_count'
            WHEN malformed THEN 'number'
            WHEN client_nr IS NOT NULL AND yearmonth BETWEEN 100001 AND 999912
                 AND yearmonth % 100 BETWEEN 1 AND 12 THEN 'sound'
            ELSE 'key' END AS status
FROM lines
LEFT JOIN headers USING (upload_id)
LEFT JOIN contents USING (upload_id, line_no)
