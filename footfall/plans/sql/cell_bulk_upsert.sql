SELECT row_key, col_family, qualifier, cell_value, make_timestamp(epoch_us(v.written_at)) AS written_at,
    CASE WHEN bool_and(is_put) OVER (PARTITION BY row_key, col_family, qualifier) THEN 'inserted'
        WHEN is_put THEN 'updated' ELSE 'kept' END AS outcome
FROM (SELECT *, false AS is_put FROM stored_cells UNION ALL BY NAME SELECT *, true AS is_put FROM valid_puts) AS v
QUALIFY row_number() OVER (
    PARTITION BY row_key, col_family, qualifier ORDER BY v.written_at DESC, is_put DESC, put_id DESC) = 1
