SELECT day, count(*) FILTER (action = 'Register') AS registrations,
    count(DISTINCT user_id) FILTER (action = 'Register') AS registered_users
FROM forum_events
GROUP BY day
