SELECT date_trunc('minute', received_at) AS window_start, count(*) AS pv, count(DISTINCT agent_ip) AS uv,
    0::BIGINT AS late_lines,
    window_start + INTERVAL 11 MINUTE > (
        SELECT greatest(min(newest), max(newest) - INTERVAL 1 HOUR)
        FROM (SELECT max(received_at) AS newest FROM access_lines GROUP BY topic, shard_no)
    ) AS is_open
FROM access_lines
GROUP BY window_start
