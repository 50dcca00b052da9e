WITH added AS (
    SELECT day || '+' || agent_ip AS row_key, 'timeIp' AS col_family, day || '+' || agent_ip AS qualifier,
        count(*) AS hits
    FROM access_lines
    GROUP BY day, agent_ip
)
SELECT row_key, col_family, qualifier,
    CASE WHEN hits IS NULL THEN cell_value
        WHEN regexp_full_match(cell_value, '[0-9]{1,18}') THEN (TRY_CAST(cell_value AS BIGINT) + hits)::VARCHAR
        ELSE hits::VARCHAR END AS cell_value
FROM detail_cells FULL JOIN added USING (row_key, col_family, qualifier)
