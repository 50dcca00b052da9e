SELECT agent_ip, window_start, count(*) AS hits, count(*) FILTER (status BETWEEN 400 AND 599) AS errors
FROM (
    SELECT agent_ip, status, time_bucket(INTERVAL 10 SECOND, ts) - to_seconds(unnest(range(0, 60, 10))) AS window_start
    FROM access_lines
)
GROUP BY agent_ip, window_start
HAVING count(*) >= 30
