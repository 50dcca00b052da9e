SELECT *, interval_start = max(interval_start) OVER () AS is_current
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, received_at) AS interval_start, count(DISTINCT agent_ip) AS uv
    FROM access_lines
    GROUP BY interval_start
)
