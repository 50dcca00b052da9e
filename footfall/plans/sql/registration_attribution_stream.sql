WITH signups AS (
    SELECT DISTINCT user_id, ts AS registered_at FROM forum_events WHERE action = 'Register' AND user_id IS NOT NULL
)
SELECT signups.user_id, registered_at, ts AS viewed_at, page_id, channel
FROM signups LEFT JOIN (SELECT * FROM forum_events WHERE action = 'View') AS views
    ON views.user_id = signups.user_id AND ts BETWEEN registered_at - INTERVAL 1800 SECOND AND registered_at
QUALIFY row_number() OVER (
    PARTITION BY signups.user_id, registered_at ORDER BY ts DESC, topic DESC, shard_no DESC, log_offset DESC) = 1
