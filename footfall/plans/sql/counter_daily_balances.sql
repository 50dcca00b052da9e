WITH days AS (
    SELECT row_key, counter_name, sent_at::DATE AS day, sum(delta)::BIGINT AS day_change
    FROM valid_deltas
    GROUP BY ALL
)
SELECT row_key, counter_name, day, day_change,
    (coalesce(total, 0) + sum(day_change) OVER (PARTITION BY row_key, counter_name ORDER BY day))::BIGINT
        AS closing_total
FROM days LEFT JOIN stored_counters USING (row_key, counter_name)
