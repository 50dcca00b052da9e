SELECT topic, shard_no, log_offset,
    CASE WHEN reject_reason IS NULL THEN ts END AS ts,
    CASE WHEN reject_reason IS NULL THEN epoch_ms END AS epoch_ms,
    CASE WHEN reject_reason IS NULL THEN user_id END AS user_id,
    CASE WHEN reject_reason IS NULL THEN page_id END AS page_id,
    CASE WHEN reject_reason IS NULL THEN channel END AS channel,
    CASE WHEN reject_reason IS NULL THEN action END AS action,
    reject_reason
FROM decoded_forum
