SELECT row_key, col_family, qualifier, cell_value FROM detail_cells WHERE NOT starts_with(row_key, '2024-02-13+')
UNION ALL
SELECT '2024-02-13+' || agent_ip, 'timeIp', '2024-02-13+' || agent_ip, count(*)::VARCHAR
FROM access_lines
WHERE day = DATE '2024-02-13'
GROUP BY agent_ip
