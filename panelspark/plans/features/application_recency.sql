SELECT client_nr, yearmonth,
       max(credit_application) OVER recent AS recency_6_months,
       (sum(nr_credit_applications) OVER recent)::BIGINT AS nr_applications_6_months,
       coalesce(lag(nr_credit_applications) OVER recent, 0) AS lag_nr_credit_applications
FROM ${current_panel}
WINDOW recent AS (
    PARTITION BY client_nr ORDER BY yearmonth ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
)
