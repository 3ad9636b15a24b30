WITH lines AS ${sound_lines},
earlier AS (
    SELECT upload_id, line_no, panel.*,
           row_number() OVER (PARTITION BY upload_id, line_no ORDER BY panel.yearmonth DESC) AS back
    FROM lines
    LEFT JOIN ${current_panel} panel
           ON panel.client_nr = lines.client_nr AND panel.yearmonth < lines.yearmonth
    QUALIFY back <= 6
),
history AS (
    SELECT upload_id, line_no, count(yearmonth)::INT AS n_history,
           MAP {
               'recency_6_months': max(credit_application)::DOUBLE,
               'nr_applications_6_months': sum(nr_credit_applications)::DOUBLE,
               'min_balance_mean_last_6': avg(min_balance),
               'volume_credit_trx_lag_2': (max(volume_credit_trx) FILTER (back = 2))::DOUBLE
           } AS past
    FROM earlier
    GROUP BY upload_id, line_no
)
SELECT upload_id, line_no, client_nr, yearmonth, n_history,
       1 / (1 + exp(-sum(weight * coalesce(inputs[feature], past[feature], fill_value)))) AS score,
       (score > 0.5)::INT AS predicted_column
FROM lines
JOIN history USING (upload_id, line_no)
JOIN model_weights ON model_name = 'history'
GROUP BY upload_id, line_no, client_nr, yearmonth, n_history
