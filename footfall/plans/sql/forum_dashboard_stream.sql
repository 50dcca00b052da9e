WITH users AS (
    SELECT day, channel, user_id, count(*) FILTER (action = 'View') AS views,
        count(*) FILTER (action = 'Register') AS signups
    FROM forum_events
    GROUP BY ALL
)
SELECT day, channel, sum(views)::BIGINT AS pv, count(*) FILTER (views > 0) AS uv,
    sum(signups)::BIGINT AS registrations,
    count(user_id) FILTER (views = 1) / nullif(count(user_id) FILTER (views > 0), 0) AS bounce_rate
FROM users
GROUP BY day, channel
