SELECT row_key, col_family, qualifier, cell_value, make_timestamp(epoch_us(written_at)) AS written_at, requests
FROM stored_cells JOIN (SELECT row_key, count(*) AS requests FROM row_requests GROUP BY row_key) USING (row_key)
