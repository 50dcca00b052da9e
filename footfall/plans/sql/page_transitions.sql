WITH steps AS (
    SELECT user_id, page_id AS from_page, lead(page_id) OVER reader AS to_page,
        epoch(lead(ts) OVER reader) - epoch(ts) AS wait
    FROM (
        SELECT DISTINCT user_id, page_id, ts, topic, shard_no, log_offset
        FROM forum_events
        WHERE action = 'View' AND user_id IS NOT NULL AND page_id IS NOT NULL
    )
    WINDOW reader AS (PARTITION BY user_id ORDER BY ts, topic, shard_no, log_offset)
)
SELECT from_page, to_page, count(*) AS moves, count(DISTINCT user_id) AS users,
    count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS move_share
FROM steps
WHERE wait <= 1800
GROUP BY from_page, to_page
