-- The declared fields of all sound upload lines, each with its line's client and month.
SELECT upload_id, line_no, column_name, value,
       (max(value) FILTER (column_name = 'client_nr') OVER line)::BIGINT AS client_nr,
       (max(value) FILTER (column_name = 'yearmonth') OVER line)::INT AS yearmonth
FROM ${upload_values}
SEMI JOIN (FROM ${upload_quarantine} WHERE status = 'sound') USING (upload_id, line_no)
WINDOW line AS (PARTITION BY upload_id, line_no)
