SELECT user_id, min(ts) OVER account AS first_seen, ts AS last_seen, page_id AS last_page_id,
    channel AS last_channel, action AS last_action, count(*) FILTER (action = 'View') OVER account AS views,
    min(ts) FILTER (action = 'Register') OVER account AS registered_at
FROM forum_events
WHERE user_id IS NOT NULL
WINDOW account AS (PARTITION BY user_id)
QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY ts DESC, topic DESC, shard_no DESC, log_offset DESC) = 1
