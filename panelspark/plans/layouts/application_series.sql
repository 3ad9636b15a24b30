WITH panel AS ${current_panel},
calendar AS (
    SELECT client_nr, unnest((SELECT list(DISTINCT yearmonth) FROM panel)) AS yearmonth
    FROM (SELECT DISTINCT client_nr FROM panel)
),
cells AS (
    SELECT client_nr, yearmonth,
           if(credit_application = 1, 1, 0)::DOUBLE AS x,
           coalesce((x - avg(x) OVER client) / nullif(stddev_pop(x) OVER client, 0), 0) AS z
    FROM calendar
    LEFT JOIN panel USING (client_nr, yearmonth)
    WINDOW client AS (PARTITION BY client_nr)
)
SELECT client_nr, list(x ORDER BY yearmonth) AS series, list(z ORDER BY yearmonth) AS scaled
FROM cells
GROUP BY client_nr
