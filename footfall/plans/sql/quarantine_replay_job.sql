WITH mended AS (
    SELECT reject_reason IS NOT NULL AS is_recovered, coalesce(nullif(agent_ip, ''), msg_key) AS visitor,
        (CASE WHEN year(ts) >= 1 THEN ts ELSE received_at + INTERVAL 8 HOUR END)::DATE AS day
    FROM decoded_access
    WHERE reject_reason IS NULL OR reject_reason IN ('short_line', 'bad_time')
), visitors AS (
    SELECT day, count(*) AS hits, count(*) FILTER (is_recovered) AS recovered
    FROM mended
    WHERE visitor <> ''
    GROUP BY day, visitor
)
SELECT day, sum(hits)::BIGINT AS pv, count(*) AS uv, sum(recovered)::BIGINT AS recovered_pv,
    count(*) FILTER (recovered = hits) AS recovered_uv
FROM visitors
GROUP BY day
