WITH valid AS (
    FROM ${keyed_rows} WHERE credit_application IN (0, 1)
    -- A row without values makes sure that every column is reported.
    UNION ALL BY NAME SELECT NULL::INT AS yearmonth
),
cells AS (
    SELECT yearmonth < 201603 AS is_train, column_name, value
    FROM valid
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (
        client_nr, credit_application, nr_credit_applications, total_nr_trx, nr_debit_trx,
        volume_debit_trx, nr_credit_trx, volume_credit_trx, min_balance, max_balance, crg
    ))
),
steps AS (
    SELECT column_name,
           count(value) FILTER (is_train) OVER whole AS n_train,
           count(value) FILTER (NOT is_train) OVER whole AS n_test,
           count(value) FILTER (is_train) OVER ascending AS train_up_to,
           count(value) FILTER (NOT is_train) OVER ascending AS test_up_to
    FROM cells
    WINDOW whole AS (PARTITION BY column_name),
           ascending AS (PARTITION BY column_name ORDER BY value)
),
gaps AS (
    SELECT column_name, n_train, n_test,
           max(abs(train_up_to / nullif(n_train, 0) - test_up_to / nullif(n_test, 0))) AS ks_d
    FROM steps
    GROUP BY ALL
),
scaled AS (
    SELECT *, sqrt(n_train * n_test / (n_train + n_test)) AS root,
           (root + 0.12 + 0.11 / root) * ks_d AS size
    FROM gaps
),
tested AS (
    SELECT * EXCLUDE (root, size),
           if(size < 0.2, 1, 2 * list_sum(
               [pow(-1, k - 1) * exp(-2 * k * k * size * size) FOR k IN range(1, 101)]
           )) AS p_value
    FROM scaled
)
SELECT *, p_value < 0.05 AS drift_status,
       count(*) FILTER (p_value < 0.05) OVER () = 0 AS passed
FROM tested
