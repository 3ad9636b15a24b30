WITH panel AS ${current_panel},
calendar AS (
    SELECT client_nr,
           unnest([m FOR m IN range(201307, 201609) IF m % 100 BETWEEN 1 AND 12]) AS yearmonth
    FROM (SELECT DISTINCT client_nr FROM panel)
)
SELECT client_nr,
       list(
           coalesce(COLUMNS('^((?:nr|volume)_.*_trx|.*_balance|credit_application)$'), 0)
           ORDER BY yearmonth
       )[:37] AS '\1_by_month',
       (count(*) FILTER (yearmonth = 201608 AND credit_application = 1))::INT
           AS credit_application_target
FROM (
    SELECT * EXCLUDE (credit_application), credit_application
    FROM calendar
    LEFT JOIN panel USING (client_nr, yearmonth)
)
GROUP BY client_nr
