WITH cells AS (FROM ${stored_measures} WHERE credit_application IN (0, 1) AND value IS NOT NULL),
boxes AS (
    SELECT measure, credit_application, quantile_cont(value, 0.25) AS q1,
           median(value) AS median, quantile_cont(value, 0.75) AS q3
    FROM cells
    GROUP BY ALL
),
fenced AS (
    SELECT *, value BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
    FROM cells
    JOIN boxes USING (measure, credit_application)
)
SELECT measure, credit_application, count(*) AS n_values, avg(value) AS mean, q1, median, q3,
       min(value) FILTER (inside) AS whisker_low,
       max(value) FILTER (inside) AS whisker_high,
       count(*) FILTER (NOT inside) AS n_outliers
FROM fenced
GROUP BY ALL
