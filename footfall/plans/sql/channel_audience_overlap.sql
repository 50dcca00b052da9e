WITH audience AS (
    SELECT *, count(*) OVER (PARTITION BY channel) AS users
    FROM (SELECT DISTINCT channel, user_id FROM forum_events WHERE action = 'View' AND user_id IS NOT NULL)
)
SELECT a.channel AS channel_a, b.channel AS channel_b, a.users AS users_a, b.users AS users_b,
    count(*) AS users_both, count(*) / (a.users + b.users - count(*)) AS jaccard
FROM audience AS a JOIN audience AS b ON a.user_id = b.user_id AND a.channel < b.channel
GROUP BY a.channel, b.channel, a.users, b.users
