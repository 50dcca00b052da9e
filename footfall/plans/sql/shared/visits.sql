WITH flagged AS (
    SELECT *, coalesce(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY agent_ip ORDER BY ts)) > 1800, true) AS opens
    FROM access_lines
), numbered AS (
    SELECT *, (sum(opens::INTEGER) OVER (PARTITION BY agent_ip ORDER BY ts))::BIGINT AS session_no FROM flagged
)
SELECT agent_ip, session_no, min(ts) AS session_start, max(ts) AS session_end, count(*) AS hits,
    coalesce(sum(bytes_sent), 0)::BIGINT AS bytes_sent
FROM numbered
GROUP BY agent_ip, session_no
