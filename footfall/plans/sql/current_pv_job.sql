SELECT *, interval_start = max(interval_start) OVER () AS is_current
FROM (
    SELECT time_bucket(INTERVAL 5 SECOND, make_timestamp(epoch_us(received_at))) AS interval_start, count(*) AS pv
    FROM access_messages
    GROUP BY interval_start
)
