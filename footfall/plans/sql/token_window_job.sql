SELECT *, window_start = max(window_start) OVER (PARTITION BY token) AS is_latest
FROM (
    SELECT time_bucket(INTERVAL 10 SECOND, received_at) AS window_start, token, count(*) AS total
    FROM line_tokens
    GROUP BY window_start, token
)
