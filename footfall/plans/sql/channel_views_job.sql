SELECT strftime(ts, '%Y-%m-%d %H:%M:%S') || '+' || channel AS row_key, ts, channel, count(*) AS views
FROM forum_events
WHERE action = 'View'
GROUP BY ts, channel
