WITH days AS (
    SELECT user_id, ts::DATE AS event_day,
           count(*) AS n_events,
           sum(value) FILTER (isfinite(value)) AS total_value,
           max(if(event_type = 'purchase', 1, 0)) AS purchased
    FROM events
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT *,
       avg(total_value) OVER (by_day ROWS 2 PRECEDING) AS total_value_rolling_mean_3,
       lag(n_events) OVER by_day AS n_events_lag_1,
       stddev_samp(n_events) OVER (by_day ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
           AS n_events_std_last_6,
       max(purchased) OVER (by_day ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING) AS recency_6
FROM days
WINDOW by_day AS (PARTITION BY user_id ORDER BY event_day)
