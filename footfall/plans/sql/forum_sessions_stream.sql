WITH flagged AS (
    SELECT *, coalesce(epoch(ts) - epoch(lag(ts) OVER (PARTITION BY user_id ORDER BY ts)) > 1800, true) AS opens
    FROM forum_events
    WHERE user_id IS NOT NULL
)
SELECT user_id, min(ts) AS session_start, max(ts) AS session_end, count(*) AS event_count,
    count(DISTINCT channel) AS channels, bool_or(action = 'Register') AS registered
FROM (SELECT *, sum(opens::INTEGER) OVER (PARTITION BY user_id ORDER BY ts) AS session_no FROM flagged)
GROUP BY user_id, session_no
