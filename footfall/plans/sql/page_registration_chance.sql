WITH RECURSIVE steps AS MATERIALIZED (
    SELECT page_id, action, lead(page_id) OVER reader AS next_page,
        CASE WHEN epoch(lead(ts) OVER reader) - epoch(ts) <= 1800 THEN lead(action) OVER reader END AS next_action
    FROM (
        SELECT DISTINCT user_id, page_id, action, ts, topic, shard_no, log_offset
        FROM forum_events
        WHERE user_id IS NOT NULL AND (action = 'Register' OR (action = 'View' AND page_id IS NOT NULL))
    )
    WINDOW reader AS (PARTITION BY user_id ORDER BY ts, topic, shard_no, log_offset)
    QUALIFY action = 'View'
), chances AS (
    SELECT 0 AS iteration, page_id, count(*) AS views, 0::DOUBLE AS chance FROM steps GROUP BY page_id
    UNION ALL
    SELECT own.iteration + 1, own.page_id, count(*),
        avg(CASE next_action WHEN 'Register' THEN 1 WHEN 'View' THEN successor.chance ELSE 0 END)
    FROM chances AS own
    JOIN steps ON steps.page_id = own.page_id
    LEFT JOIN chances AS successor ON successor.page_id = next_page
    WHERE own.iteration < 15
    GROUP BY own.iteration, own.page_id
)
SELECT page_id, views, chance FROM chances WHERE iteration = 15
