SELECT coalesce(a.client_nr, b.client_nr) AS client_nr,
       coalesce(a.yearmonth, b.yearmonth) AS yearmonth,
       credit_application, nr_credit_applications,
       b.* EXCLUDE (row_nr, client_nr, yearmonth, crg),
       if(isnan(crg), NULL, crg) AS crg,
       CASE WHEN b.row_nr IS NULL THEN 'applications'
            WHEN a.row_nr IS NULL THEN 'activity'
            ELSE 'both' END AS found_in
FROM application_export a
FULL JOIN activity_export b ON a.client_nr = b.client_nr AND a.yearmonth = b.yearmonth
