SELECT *
FROM ${current_panel}
QUALIFY bool_or(credit_application = 1) OVER (PARTITION BY client_nr)
