SELECT day, browser, count(*) AS pv, count(DISTINCT agent_ip) AS uv FROM access_lines GROUP BY day, browser
