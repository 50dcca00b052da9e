WITH hours AS (
    SELECT date_trunc('hour', received_at) AS hour_start, token, count(*) AS total
    FROM line_tokens
    WHERE token <> ''
    GROUP BY ALL
), compared AS (
    SELECT hours.*, coalesce(earlier.total, 0) AS previous_total
    FROM hours LEFT JOIN hours AS earlier
        ON earlier.token = hours.token AND earlier.hour_start = hours.hour_start - INTERVAL 1 HOUR
)
SELECT hour_start,
    (row_number() OVER (PARTITION BY hour_start ORDER BY total - previous_total DESC, token))::INTEGER AS rank_no,
    token, total, previous_total
FROM compared
WHERE total > previous_total
QUALIFY rank_no <= 5
