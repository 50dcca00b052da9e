SELECT row_key, col_family, qualifier, cell_value, make_timestamp(epoch_us(written_at)) AS written_at
FROM stored_cells
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY col_family, qualifier) = 1
