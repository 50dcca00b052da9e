WITH flagged AS (
    SELECT path, coalesce(epoch(ts) - epoch(lag(ts) OVER visitor) > 1800, true) AS enters,
        coalesce(epoch(lead(ts) OVER visitor) - epoch(ts) > 1800, true) AS leaves
    FROM access_lines
    WHERE path IS NOT NULL
    WINDOW visitor AS (PARTITION BY agent_ip ORDER BY ts, topic, shard_no, log_offset)
)
SELECT path, count(*) AS pv, count(*) FILTER (enters) AS entrances, count(*) FILTER (leaves) AS exits,
    count(*) FILTER (enters AND leaves) AS bounces, bounces / nullif(entrances, 0) AS bounce_rate
FROM flagged
GROUP BY path
