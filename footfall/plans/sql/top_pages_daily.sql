SELECT day, (row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, path))::INTEGER AS rank_no, path,
    count(*) AS pv, count(DISTINCT agent_ip) AS uv
FROM access_lines
WHERE path IS NOT NULL
GROUP BY day, path
QUALIFY rank_no <= 10
