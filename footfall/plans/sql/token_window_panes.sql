SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start,
    time_bucket(INTERVAL 5 SECOND, received_at) AS pane_start, token, count(*) AS total
FROM line_tokens
GROUP BY window_start, pane_start, token
