WITH panel AS ${current_panel},
applications AS (
    SELECT client_nr, yearmonth, credit_application, nr_credit_applications
    FROM (FROM panel UNION ALL BY NAME FROM ${corrected_applications})
    QUALIFY row_number() OVER (PARTITION BY client_nr, yearmonth ORDER BY row_nr NULLS LAST) = 1
),
activity AS (
    SELECT * EXCLUDE (credit_application, nr_credit_applications, row_nr)
    FROM (FROM panel UNION ALL BY NAME FROM ${corrected_activity})
    QUALIFY row_number() OVER (PARTITION BY client_nr, yearmonth ORDER BY row_nr NULLS LAST) = 1
),
merged AS (FROM applications FULL JOIN activity USING (client_nr, yearmonth)),
unchanged AS (FROM merged INTERSECT FROM panel)
SELECT merged.*,
       CASE WHEN panel.client_nr IS NULL THEN 'inserted'
            WHEN unchanged.client_nr IS NULL THEN 'updated'
            ELSE 'unchanged' END AS change
FROM merged
LEFT JOIN panel USING (client_nr, yearmonth)
LEFT JOIN unchanged USING (client_nr, yearmonth)
