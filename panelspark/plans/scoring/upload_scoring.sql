SELECT upload_id, line_no, client_nr, yearmonth,
       1 / (1 + exp(-sum(weight * coalesce(inputs[feature], fill_value)))) AS score,
       (score > 0.5)::INT AS predicted_column
FROM ${sound_lines}
JOIN model_weights ON model_name = 'monthly'
GROUP BY upload_id, line_no, client_nr, yearmonth
