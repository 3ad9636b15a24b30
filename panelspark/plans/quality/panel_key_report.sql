WITH versions AS (
    SELECT * EXCLUDE (load_seq, loaded_at), count(*) AS copies FROM ${stored_rows} GROUP BY ALL
)
SELECT client_nr, yearmonth,
       CASE WHEN client_nr IS NULL OR yearmonth IS NULL THEN 'null_key'
            WHEN yearmonth NOT BETWEEN 100001 AND 999912 THEN 'bad_month'
            WHEN yearmonth % 100 NOT BETWEEN 1 AND 12 THEN 'bad_month'
            WHEN count(*) > 1 THEN 'conflict'
            WHEN sum(copies) > 1 THEN 'repeat' END AS problem,
       sum(copies)::BIGINT AS n_rows,
       count(*) AS n_versions
FROM versions
GROUP BY client_nr, yearmonth
HAVING problem IS NOT NULL
