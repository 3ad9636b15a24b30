SELECT client_nr,
       (32 - row_number() OVER (PARTITION BY client_nr ORDER BY yearmonth DESC))::INT AS step,
       yearmonth, credit_application,
       coalesce(COLUMNS('_trx|_balance|crg'), 0)::FLOAT
FROM ${current_panel}
WHERE credit_application IN (0, 1)
QUALIFY step >= 0
