SELECT row_key, col_family, qualifier, cell_value, make_timestamp(epoch_us(p.written_at)) AS written_at, put_id
FROM valid_puts AS p
QUALIFY row_number() OVER (PARTITION BY row_key, col_family, qualifier ORDER BY p.written_at DESC, put_id DESC) = 1
