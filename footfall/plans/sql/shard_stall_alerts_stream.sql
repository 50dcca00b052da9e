WITH arrivals AS (
    SELECT 'access' AS feed, topic, shard_no, received_at FROM access_messages
    UNION
    SELECT 'forum', topic, shard_no, received_at FROM forum_messages
), silences AS (
    SELECT feed, topic, shard_no, epoch_us(received_at) AS since,
        lead(since) OVER (PARTITION BY feed, topic, shard_no ORDER BY since) AS resumed,
        max(since) OVER () AS newest
    FROM arrivals
)
SELECT feed, topic, shard_no, make_timestamp(since) AS silent_since, make_timestamp(resumed) AS resumed_at,
    (coalesce(resumed, newest) - since) // 1000000 AS silent_seconds
FROM silences
WHERE coalesce(resumed, newest) - since > 600000000
