WITH batches AS (
    SELECT day, agent_ip, time_bucket(INTERVAL 5 SECOND, received_at) AS batch, count(*) AS lines
    FROM access_lines
    GROUP BY ALL
), visitors AS (
    SELECT day, sum(lines) AS hits, arg_max(lines, batch) AS kept FROM batches GROUP BY day, agent_ip
)
SELECT day, count(*) AS uv, sum(hits)::BIGINT AS pv, sum(kept)::BIGINT AS pv_overwritten,
    count(*) FILTER (kept < hits) AS undercounted
FROM visitors
GROUP BY day
