SELECT CASE WHEN yearmonth < 201509 THEN 'train'
            WHEN yearmonth < 201603 THEN 'validation'
            ELSE 'test' END AS side,
       credit_application,
       count(*) AS n_rows,
       count(DISTINCT client_nr) AS n_clients,
       count(*) / sum(count(*)) OVER (PARTITION BY side) AS share,
       1 / (2 * share) AS class_weight
FROM ${current_panel}
WHERE credit_application IN (0, 1)
GROUP BY side, credit_application
