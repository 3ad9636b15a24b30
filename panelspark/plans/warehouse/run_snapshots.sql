SELECT * EXCLUDE (load_seq, loaded_at)
FROM (SELECT unnest(['2016-01-01', '2016-11-01']) AS run_id, * FROM ${keyed_rows})
WHERE loaded_at < run_id::TIMESTAMP
QUALIFY row_number() OVER (PARTITION BY run_id, client_nr, yearmonth ORDER BY load_seq DESC) = 1
