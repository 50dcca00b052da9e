WITH outcomes AS (
    SELECT feed, topic, received_at::DATE AS arrival_day, coalesce(reject_reason, 'valid') AS outcome,
        count(*) AS messages
    FROM (
        SELECT 'access' AS feed, topic, received_at, reject_reason FROM decoded_access
        UNION ALL
        SELECT 'forum', topic, received_at, reject_reason FROM decoded_forum
    )
    GROUP BY ALL
)
SELECT *, messages / sum(messages) OVER (PARTITION BY feed, topic, arrival_day) AS day_share FROM outcomes
