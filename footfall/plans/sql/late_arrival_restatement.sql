SELECT day, count(*) FILTER (on_time) AS pv_at_close, count(DISTINCT agent_ip) FILTER (on_time) AS uv_at_close,
    count(*) AS pv, count(DISTINCT agent_ip) AS uv, max(received_at) AS last_received
FROM (SELECT *, received_at < day + INTERVAL 16 HOUR AS on_time FROM access_lines)
GROUP BY day
