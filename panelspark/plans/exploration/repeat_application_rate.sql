WITH flagged AS (
    SELECT yearmonth, credit_application,
           coalesce(bool_or(credit_application = 1) OVER (
               PARTITION BY client_nr ORDER BY yearmonth ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING
           ), false)::INT AS applied_recently
    FROM ${current_panel}
)
SELECT yearmonth, applied_recently,
       count(*) AS n_rows,
       count(*) FILTER (credit_application = 1) AS n_applied,
       n_applied / n_rows AS rate
FROM flagged
WHERE credit_application IN (0, 1)
GROUP BY yearmonth, applied_recently
