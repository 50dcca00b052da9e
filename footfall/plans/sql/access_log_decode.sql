SELECT topic, shard_no, log_offset,
    CASE WHEN reject_reason IS NULL THEN ip END AS ip,
    CASE WHEN reject_reason IS NULL THEN ts END AS ts,
    CASE WHEN reject_reason IS NULL THEN request END AS request,
    CASE WHEN reject_reason IS NULL THEN status END AS status,
    CASE WHEN reject_reason IS NULL THEN bytes_sent END AS bytes_sent,
    CASE WHEN reject_reason IS NULL THEN referer END AS referer,
    CASE WHEN reject_reason IS NULL THEN browser END AS browser,
    CASE WHEN reject_reason IS NULL THEN agent_ip END AS agent_ip,
    reject_reason
FROM decoded_access
