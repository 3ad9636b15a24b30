SELECT row_number() OVER (ORDER BY client_nr, yearmonth) - 1 AS row_index,
       *,
       yearmonth // 100 AS year,
       yearmonth % 100 AS month,
       make_date(yearmonth // 100, yearmonth % 100, 1) AS month_start
FROM ${current_panel}
