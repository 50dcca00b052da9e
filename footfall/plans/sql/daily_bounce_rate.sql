SELECT day, count(*) AS viewers, count(*) FILTER (views = 1) AS bounced, bounced / viewers AS bounce_rate
FROM (
    SELECT day, count(*) AS views FROM forum_events WHERE action = 'View' AND user_id IS NOT NULL
    GROUP BY day, user_id
)
GROUP BY day
