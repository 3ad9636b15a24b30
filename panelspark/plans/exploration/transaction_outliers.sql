WITH scored AS (
    SELECT client_nr, yearmonth, load_seq, total_nr_trx,
           (total_nr_trx - avg(total_nr_trx) OVER ())
               / nullif(stddev_pop(total_nr_trx) OVER (), 0) AS z
    FROM client_months
)
SELECT *, count(*) OVER () AS n_outliers FROM scored WHERE z > 3
