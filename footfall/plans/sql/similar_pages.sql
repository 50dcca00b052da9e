WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY page_id) AS users
    FROM (
        SELECT DISTINCT page_id, user_id
        FROM forum_events
        WHERE action = 'View' AND user_id IS NOT NULL AND page_id IS NOT NULL
    )
    QUALIFY users >= 3
)
SELECT a.page_id AS page_a, b.page_id AS page_b, count(*) AS users_both,
    count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audience AS a JOIN audience AS b ON a.user_id = b.user_id AND a.page_id < b.page_id
GROUP BY a.page_id, b.page_id, a.users, b.users
HAVING 3 * count(*) >= a.users + b.users
