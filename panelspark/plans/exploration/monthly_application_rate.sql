SELECT make_date(yearmonth // 100, yearmonth % 100, 1) AS month_start,
       count(*) AS n_clients,
       count(*) FILTER (credit_application IN (0, 1)) AS n_labelled,
       count(*) FILTER (credit_application = 1) AS n_applied,
       n_applied / nullif(n_labelled, 0) AS rate
FROM ${current_panel}
GROUP BY yearmonth
