WITH winners AS (
    SELECT row_key, qualifier, make_timestamp(epoch_us(written_at)) AS version,
        CASE WHEN regexp_full_match(cell_value, '[0-9]{1,18}') THEN TRY_CAST(cell_value AS BIGINT) END AS figure
    FROM (SELECT *, false AS is_put FROM stored_cells UNION ALL BY NAME SELECT *, true AS is_put FROM cell_puts)
    WHERE col_family = 'info' AND qualifier IN ('PV', 'UV') AND row_key <> ''
    QUALIFY row_number() OVER (
        PARTITION BY row_key, qualifier ORDER BY written_at DESC, is_put DESC, put_id DESC) = 1
)
SELECT row_key, max(figure) FILTER (qualifier = 'PV') AS pv, max(figure) FILTER (qualifier = 'UV') AS uv,
    max(version) FILTER (qualifier = 'PV') AS pv_written_at, max(version) FILTER (qualifier = 'UV') AS uv_written_at
FROM winners
GROUP BY row_key
