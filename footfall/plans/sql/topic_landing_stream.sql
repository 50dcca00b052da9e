SELECT DISTINCT feed, topic, shard_no, log_offset, line, make_timestamp(epoch_us(received_at)) AS received_at,
    make_timestamp(epoch_us(received_at))::DATE AS arrival_day
FROM (SELECT 'access' AS feed, * FROM access_messages UNION ALL SELECT 'forum', * FROM forum_messages)
