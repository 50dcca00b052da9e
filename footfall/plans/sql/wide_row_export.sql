SELECT row_key, col_family, chunk_no, count(*)::INTEGER AS cell_count,
    list(qualifier ORDER BY qualifier) AS qualifiers, list(cell_value ORDER BY qualifier) AS cell_values
FROM (
    SELECT *, (row_number() OVER (PARTITION BY row_key, col_family ORDER BY qualifier) - 1) // 500 AS chunk_no
    FROM stored_cells
)
GROUP BY row_key, col_family, chunk_no
