SELECT day, count(*) FILTER (is_new) AS new_visitors, count(*) FILTER (NOT is_new) AS returning_visitors,
    (sum(count(*) FILTER (is_new)) OVER (ORDER BY day))::BIGINT AS total_visitors
FROM (
    SELECT day, day = min(day) OVER (PARTITION BY agent_ip) AS is_new
    FROM (SELECT DISTINCT day, agent_ip FROM access_lines)
)
GROUP BY day
