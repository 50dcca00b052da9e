SELECT window_start, token, count(*) AS total
FROM (SELECT date_trunc('second', received_at) - to_seconds(unnest([0, 1, 2])) AS window_start, token FROM line_tokens)
GROUP BY window_start, token
