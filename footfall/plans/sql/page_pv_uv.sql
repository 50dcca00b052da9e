SELECT page_id, count(*) AS pv, count(DISTINCT coalesce(user_id, -1)) AS uv
FROM forum_events
WHERE action = 'View' AND page_id IS NOT NULL
GROUP BY page_id
