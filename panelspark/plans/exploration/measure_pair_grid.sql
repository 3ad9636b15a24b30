WITH cells AS (
    SELECT id, crg, unnest(range(6)) AS place,
           unnest(['nr_debit_trx', 'volume_debit_trx', 'nr_credit_trx', 'volume_credit_trx',
                   'min_balance', 'max_balance']) AS measure,
           unnest([nr_debit_trx, volume_debit_trx, nr_credit_trx, volume_credit_trx,
                   min_balance, max_balance]) AS value
    FROM (SELECT *, row_number() OVER () AS id FROM ${stored_rows} WHERE crg IS NOT NULL)
),
binned AS MATERIALIZED (
    SELECT *, (sign(value) * length(bin(abs(value))))::INT AS bin FROM cells WHERE value IS NOT NULL
)
SELECT x.measure AS measure_x, y.measure AS measure_y, x.crg, x.bin AS bin_x, y.bin AS bin_y,
       count(*) AS n_rows
FROM binned x
JOIN binned y ON x.id = y.id AND x.place < y.place
GROUP BY ALL
