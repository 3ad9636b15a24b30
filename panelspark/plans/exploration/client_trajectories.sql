SELECT client_nr,
       list(yearmonth ORDER BY yearmonth) AS yearmonths,
       list(total_nr_trx ORDER BY yearmonth) AS total_nr_trx,
       list(nr_debit_trx ORDER BY yearmonth) AS nr_debit_trx
FROM ${current_panel}
GROUP BY client_nr
