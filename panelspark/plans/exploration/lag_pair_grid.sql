SELECT credit_application,
       (sign(previous) * length(bin(abs(previous))))::INT AS bin_previous,
       (sign(total_nr_trx) * length(bin(abs(total_nr_trx))))::INT AS bin_current,
       count(*) AS n_rows
FROM (
    SELECT *, lag(total_nr_trx) OVER (PARTITION BY client_nr ORDER BY yearmonth) AS previous
    FROM ${current_panel}
)
WHERE credit_application IN (0, 1) AND previous IS NOT NULL AND total_nr_trx IS NOT NULL
GROUP BY ALL
