WITH runs AS (
    SELECT agent_ip, count(*) AS days
    FROM (
        SELECT agent_ip, day - (row_number() OVER (PARTITION BY agent_ip ORDER BY day))::INTEGER AS run
        FROM (SELECT DISTINCT agent_ip, day FROM access_lines)
    )
    GROUP BY agent_ip, run
), browsers AS (
    SELECT agent_ip, browser AS main_browser FROM access_lines GROUP BY agent_ip, browser
    QUALIFY row_number() OVER (PARTITION BY agent_ip ORDER BY count(*) DESC, browser) = 1
)
SELECT agent_ip, min(ts) AS first_seen, max(ts) AS last_seen, count(*) AS hits,
    count(DISTINCT day) AS active_days, longest_streak, main_browser
FROM access_lines
JOIN (SELECT agent_ip, max(days) AS longest_streak FROM runs GROUP BY agent_ip) USING (agent_ip)
JOIN browsers USING (agent_ip)
GROUP BY agent_ip, longest_streak, main_browser
