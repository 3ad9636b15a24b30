WITH cells AS (
    SELECT crg, credit_application, count(*) AS n_rows,
           (sum(count(*)) OVER (PARTITION BY crg))::BIGINT AS grade_rows
    FROM ${stored_rows}
    WHERE crg IS NOT NULL
    GROUP BY crg, credit_application
)
SELECT *, (dense_rank() OVER (ORDER BY grade_rows DESC, crg))::INT AS grade_rank FROM cells
