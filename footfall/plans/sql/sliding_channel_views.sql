SELECT window_start, channel, count(*) AS views
FROM (SELECT ts - to_seconds(unnest([0, 1, 2])) AS window_start, channel FROM forum_events WHERE action = 'View')
GROUP BY window_start, channel
