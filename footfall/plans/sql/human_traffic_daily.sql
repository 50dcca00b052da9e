WITH robots AS (
    SELECT agent_ip FROM visitor_labels WHERE is_bot
    UNION
    SELECT agent_ip FROM access_lines WHERE regexp_matches(browser, '[Bb][Oo][Tt]')
)
SELECT day, count(*) FILTER (NOT is_robot) AS human_pv, count(DISTINCT agent_ip) FILTER (NOT is_robot) AS human_uv,
    count(*) FILTER (is_robot) AS robot_pv, count(DISTINCT agent_ip) FILTER (is_robot) AS robot_uv
FROM (SELECT *, agent_ip IN (SELECT agent_ip FROM robots) AS is_robot FROM access_lines)
GROUP BY day
