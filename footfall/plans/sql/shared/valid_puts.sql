SELECT * FROM cell_puts WHERE row_key <> '' AND col_family <> '' AND qualifier IS NOT NULL
