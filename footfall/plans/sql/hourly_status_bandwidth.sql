WITH hours AS (
    SELECT day + to_hours(unnest(range(24))) AS hour_start FROM (SELECT DISTINCT day FROM access_lines)
)
SELECT hour_start, count(ts) AS hits, count(*) FILTER (status BETWEEN 400 AND 499) AS client_errors,
    count(*) FILTER (status BETWEEN 500 AND 599) AS server_errors, count(ts) - count(status) AS unknown_status,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent,
    (client_errors + server_errors) / nullif(hits, 0) AS error_rate
FROM hours LEFT JOIN access_lines ON date_trunc('hour', ts) = hour_start
GROUP BY hour_start
