SELECT 'test' AS row_key, 'f' AS col_family, 'cid' AS qualifier, coalesce(line, 'null') AS cell_value,
    topic, shard_no, log_offset, make_timestamp(epoch_us(received_at)) AS received_at
FROM forum_messages
ORDER BY received_at DESC, topic DESC, shard_no DESC, log_offset DESC
LIMIT 1
