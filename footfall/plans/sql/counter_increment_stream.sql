WITH added AS (
    SELECT row_key, counter_name, sum(delta) AS amount, count(*) AS increments FROM valid_deltas GROUP BY ALL
)
SELECT row_key, counter_name, (coalesce(total, 0) + coalesce(amount, 0))::BIGINT AS total,
    coalesce(increments, 0) AS increments
FROM stored_counters FULL JOIN added USING (row_key, counter_name)
