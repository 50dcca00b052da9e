SELECT DISTINCT delta_id, row_key, counter_name, delta, make_timestamp(epoch_us(sent_at)) AS sent_at
FROM counter_deltas
WHERE row_key <> '' AND counter_name IS NOT NULL AND delta IS NOT NULL
