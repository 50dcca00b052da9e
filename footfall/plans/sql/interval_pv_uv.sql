SELECT time_bucket(INTERVAL 5 SECOND, ts) AS interval_start, count(*) AS pv, count(DISTINCT agent_ip) AS uv
FROM access_lines
GROUP BY interval_start
