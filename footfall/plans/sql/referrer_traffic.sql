WITH hosts AS (
    SELECT day, agent_ip,
        CASE WHEN referer IN ('', '-') THEN '(direct)' ELSE coalesce(nullif(translate(
            regexp_extract(referer, '^[Hh][Tt][Tt][Pp][Ss]?://([^/:?#]*)', 1),
            'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), ''), '(other)') END AS referrer_host
    FROM access_lines
)
SELECT day, referrer_host, count(*) AS pv, count(DISTINCT agent_ip) AS uv,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS pv_share
FROM hosts
GROUP BY day, referrer_host
