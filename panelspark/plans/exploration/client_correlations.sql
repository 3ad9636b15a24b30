WITH units AS (
    SELECT row_number() OVER () AS id,
           avg(COLUMNS(* EXCLUDE (client_nr, yearmonth, load_seq, loaded_at)))
    FROM ${stored_rows}
    WHERE client_nr IS NOT NULL
    GROUP BY client_nr
    -- A row without values makes sure that every column is reported.
    UNION ALL BY NAME SELECT 0 AS id
),
cells AS MATERIALIZED (
    SELECT id, name, value
    FROM units
    UNPIVOT INCLUDE NULLS (value FOR name IN (
        credit_application, nr_credit_applications, total_nr_trx, nr_debit_trx, volume_debit_trx,
        nr_credit_trx, volume_credit_trx, min_balance, max_balance, crg
    ))
)
SELECT a.name AS column_a, b.name AS column_b,
       count(a.value + b.value) AS n_pairs,
       nullif(corr(a.value, b.value), 'NaN'::DOUBLE) AS pearson_r
FROM cells a
JOIN cells b USING (id)
GROUP BY ALL
