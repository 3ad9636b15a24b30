SELECT *
FROM (SELECT * EXCLUDE (row_nr) FROM ${corrected_applications})
FULL JOIN (SELECT * EXCLUDE (row_nr) FROM ${corrected_activity}) USING (client_nr, yearmonth)
