SELECT grain, date_trunc(grain, ts)::TIMESTAMP AS period_start, count(*) AS pv, count(DISTINCT agent_ip) AS uv
FROM (SELECT ts, agent_ip, unnest(['hour', 'day', 'week', 'month']) AS grain FROM access_lines)
GROUP BY grain, period_start
UNION ALL
SELECT 'all', min(ts), count(*), count(DISTINCT agent_ip) FROM access_lines HAVING count(*) > 0
