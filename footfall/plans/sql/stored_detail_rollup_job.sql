WITH cells AS (
    SELECT TRY_CAST(row_key[:10] AS DATE) AS day, row_key,
        CASE WHEN col_family = 'timeIp' AND qualifier = row_key AND regexp_full_match(cell_value, '[0-9]{1,18}')
            THEN TRY_CAST(cell_value AS BIGINT) END AS hits
    FROM detail_cells
    WHERE regexp_matches(row_key, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[+]')
)
SELECT day, coalesce(sum(hits), 0)::BIGINT AS pv, count(DISTINCT row_key) AS uv,
    count(DISTINCT row_key) - count(hits) AS unreadable
FROM cells
WHERE year(day) >= 1
GROUP BY day
