-- The sound upload lines, each with a map of its eight measures.
SELECT upload_id, line_no, client_nr, yearmonth, map(list(column_name), list(value)) AS inputs
FROM ${sound_values}
WHERE column_name NOT IN ('client_nr', 'yearmonth', 'credit_application', 'nr_credit_applications')
GROUP BY ALL
