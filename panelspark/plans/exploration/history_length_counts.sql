SELECT n_months, count(*) AS n_clients
FROM (SELECT count(*) AS n_months FROM ${current_panel} GROUP BY client_nr)
GROUP BY n_months
