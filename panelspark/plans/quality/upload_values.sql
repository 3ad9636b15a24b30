-- The declared fields of the data lines that are as long as their header.
SELECT upload_id, line_no, column_name,
       field IN ('', 'NaN') AS missing,
       if(regexp_full_match(
              field, if(column_name = 'crg', '-?[0-9]{1,15}(\.[0-9]+)?', '-?[0-9]{1,15}(\.0+)?')
          ), try_cast(field AS DOUBLE), NULL) AS value
FROM ${upload_fields}
JOIN ${upload_columns} USING (upload_id, width, position)
WHERE line_no > 1 AND (required OR column_name IN ('credit_application', 'nr_credit_applications'))
