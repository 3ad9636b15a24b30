SELECT client_nr,
       count(*) AS n_months,
       min(yearmonth) AS first_month,
       max(yearmonth) AS last_month,
       count(*) OVER () AS n_short_clients
FROM ${current_panel}
GROUP BY client_nr
HAVING count(*) < 32
