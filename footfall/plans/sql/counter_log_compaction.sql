WITH added AS (
    SELECT row_key, counter_name, sum(delta) FILTER (is_old) AS folded, count(*) FILTER (NOT is_old) AS waiting,
        sum(delta) FILTER (NOT is_old) AS waiting_sum
    FROM (SELECT *, sent_at < TIMESTAMP '2024-03-04 00:00:00' AS is_old FROM valid_deltas)
    GROUP BY ALL
)
SELECT row_key, counter_name, (coalesce(total, 0) + coalesce(folded, 0))::BIGINT AS snapshot_total,
    coalesce(waiting, 0) AS pending_count, coalesce(waiting_sum, 0)::BIGINT AS pending_sum
FROM stored_counters FULL JOIN added USING (row_key, counter_name)
