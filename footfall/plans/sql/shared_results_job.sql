SELECT 'detail' AS table_name, day || '+' || agent_ip AS row_key, 'timeIp' AS col_family, row_key AS qualifier,
    count(*)::VARCHAR AS cell_value
FROM access_lines
GROUP BY row_key
UNION ALL
SELECT 'summary', day::VARCHAR, 'info', unnest(['PV', 'UV']), unnest([count(*), count(DISTINCT agent_ip)])::VARCHAR
FROM access_lines
GROUP BY day
UNION ALL
SELECT 'channel', ts || '+' || channel AS row_key, 'f', row_key, count(*)::VARCHAR
FROM forum_events
WHERE action = 'View'
GROUP BY ts, channel
