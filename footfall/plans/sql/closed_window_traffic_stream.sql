WITH placed AS (
    SELECT time_bucket(INTERVAL 10 MINUTE, ts) AS window_start, agent_ip,
        received_at + INTERVAL 8 HOUR >= window_start + INTERVAL 40 MINUTE AS is_late
    FROM access_lines
)
SELECT window_start, count(*) FILTER (NOT is_late) AS pv, count(DISTINCT agent_ip) FILTER (NOT is_late) AS uv,
    count(*) FILTER (is_late) AS late_lines
FROM placed
GROUP BY window_start
