SELECT ts, count(DISTINCT coalesce(user_id, -1)) AS users FROM forum_events WHERE action = 'View' GROUP BY ts
