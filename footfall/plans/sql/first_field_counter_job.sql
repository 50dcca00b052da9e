WITH intervals AS (
    SELECT split_part(line, chr(9), 1) AS qualifier,
        time_bucket(INTERVAL 5 SECOND, make_timestamp(epoch_us(received_at))) AS start, count(*) AS messages
    FROM access_messages
    WHERE line IS NOT NULL
    GROUP BY ALL
)
SELECT 'Counter' AS row_key, 'c1' AS col_family, qualifier, arg_max(messages, start)::VARCHAR AS cell_value,
    max(start) AS interval_start, sum(messages)::BIGINT AS total
FROM intervals
GROUP BY qualifier
