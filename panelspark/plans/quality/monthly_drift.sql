WITH cells AS ${panel_measures},
months AS (SELECT DISTINCT yearmonth, measure FROM cells WHERE yearmonth >= 201501),
pooled AS (
    SELECT months.*, value, cells.yearmonth < 201501 AS is_base
    FROM months
    JOIN cells ON cells.measure = months.measure
              AND (cells.yearmonth < 201501 OR cells.yearmonth = months.yearmonth)
),
steps AS (
    SELECT yearmonth, measure,
           count(value) FILTER (is_base) OVER whole AS n_base,
           count(value) FILTER (NOT is_base) OVER whole AS n_month,
           count(value) FILTER (is_base) OVER ascending AS base_up_to,
           count(value) FILTER (NOT is_base) OVER ascending AS month_up_to
    FROM pooled
    WINDOW whole AS (PARTITION BY yearmonth, measure),
           ascending AS (PARTITION BY yearmonth, measure ORDER BY value)
),
gaps AS (
    SELECT yearmonth, measure, n_base, n_month,
           max(abs(base_up_to / nullif(n_base, 0) - month_up_to / nullif(n_month, 0))) AS ks_d
    FROM steps
    GROUP BY ALL
),
scaled AS (
    SELECT *, sqrt(n_base * n_month / (n_base + n_month)) AS root,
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
SELECT *, p_value < 0.05 AS drift_status FROM tested
