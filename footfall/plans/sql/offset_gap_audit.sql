WITH offsets AS (
    SELECT feed, topic, shard_no, log_offset, count(*) AS deliveries
    FROM (SELECT 'access' AS feed, * FROM access_messages UNION ALL SELECT 'forum', * FROM forum_messages)
    GROUP BY ALL
), holes AS (
    SELECT *,
        coalesce(log_offset - lag(log_offset) OVER (PARTITION BY feed, topic, shard_no ORDER BY log_offset) - 1, 0)
            AS hole
    FROM offsets
)
SELECT feed, topic, shard_no, min(log_offset) AS first_offset, max(log_offset) AS last_offset,
    count(*) AS messages, sum(deliveries - 1)::BIGINT AS redelivered, sum(hole)::BIGINT AS missing,
    count(*) FILTER (hole > 0) AS gaps, max(hole) AS longest_gap
FROM holes
GROUP BY feed, topic, shard_no
