WITH latest AS (
    SELECT *
    FROM score_log
    WHERE client_nr IS NOT NULL
      AND yearmonth BETWEEN 100001 AND 999912
      AND yearmonth % 100 BETWEEN 1 AND 12
      AND score BETWEEN 0 AND 1
    QUALIFY row_number() OVER (
        PARTITION BY model_nr, yearmonth, client_nr ORDER BY scored_at DESC, score_id DESC
    ) = 1
),
ranked AS (
    SELECT model_nr, yearmonth,
           (row_number() OVER (
               PARTITION BY model_nr, yearmonth ORDER BY score DESC, client_nr
           ))::INT
               AS place,
           client_nr, score
    FROM latest
)
SELECT ranked.*, credit_application, crg
FROM ranked
LEFT JOIN ${current_panel} USING (client_nr, yearmonth)
WHERE place <= 100
