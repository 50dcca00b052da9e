SELECT day, agent_ip, count(*) AS hits FROM access_lines GROUP BY day, agent_ip
