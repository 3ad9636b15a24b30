-- The current row of every client-month.
SELECT * EXCLUDE (load_seq, loaded_at)
FROM ${keyed_rows}
QUALIFY row_number() OVER (PARTITION BY client_nr, yearmonth ORDER BY load_seq DESC) = 1
