WITH RECURSIVE steps AS MATERIALIZED (
    SELECT page_id, lead(page_id) OVER reader AS next_page, epoch(lead(ts) OVER reader) - epoch(ts) AS wait
    FROM forum_events
    WHERE action = 'View' AND user_id IS NOT NULL AND page_id IS NOT NULL
    WINDOW reader AS (PARTITION BY user_id ORDER BY ts, topic, shard_no, log_offset)
), ties AS MATERIALIZED (
    SELECT page_id AS a, next_page AS b
    FROM steps
    WHERE wait <= 1800 AND page_id <> next_page
    GROUP BY page_id, next_page
    QUALIFY count(*) >= 2 AND 4 * count(*) >= sum(count(*)) OVER (PARTITION BY page_id)
), connected AS (
    SELECT DISTINCT page_id, page_id AS other FROM steps
    UNION
    SELECT page_id, b FROM connected JOIN (SELECT a, b FROM ties UNION SELECT b, a FROM ties) ON a = other
)
SELECT page_id, min(other) AS cluster_id, count(*) AS cluster_size FROM connected GROUP BY page_id
