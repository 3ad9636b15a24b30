SELECT * EXCLUDE (load_seq, loaded_at),
       if(bool_or(credit_application = 1) OVER (PARTITION BY client_nr), 'applicant', 'never')
           AS cohort
FROM ${stored_rows}
WHERE client_nr IS NOT NULL
