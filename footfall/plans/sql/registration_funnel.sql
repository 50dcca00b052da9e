WITH viewed AS (
    SELECT user_id, min(ts) AS first_view, max(day) AS last_view_day
    FROM forum_events
    WHERE action = 'View' AND user_id IS NOT NULL
    GROUP BY user_id
), signed_up AS (
    SELECT user_id, min(day) AS signup_day
    FROM forum_events JOIN viewed USING (user_id)
    WHERE action = 'Register' AND ts > first_view AND ts <= first_view + INTERVAL 604800 SECOND
    GROUP BY user_id
)
SELECT first_view::DATE AS first_view_day, count(*) AS viewers, count(signup_day) AS registered,
    count(*) FILTER (last_view_day > signup_day) AS returned, registered / viewers AS conversion
FROM viewed LEFT JOIN signed_up USING (user_id)
GROUP BY first_view_day
