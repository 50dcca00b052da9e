WITH fields AS (
    SELECT *, string_split(line, ',') AS f FROM forum_messages
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(f[1], '[0-9]{4}-[0-9]{2}-[0-9]{2} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(f[1], '%Y-%m-%d %H:%M:%S') END AS parsed
    FROM fields
)
SELECT topic, shard_no, log_offset, make_timestamp(epoch_us(received_at)) AS received_at, parsed AS ts,
    CASE WHEN regexp_full_match(f[2], '[0-9]{1,18}') THEN TRY_CAST(f[2] AS BIGINT) END AS epoch_ms,
    CASE WHEN regexp_full_match(f[3], '[0-9]{1,18}') THEN TRY_CAST(f[3] AS BIGINT) END AS user_id,
    CASE WHEN regexp_full_match(f[4], '[0-9]{1,18}') THEN TRY_CAST(f[4] AS BIGINT) END AS page_id,
    f[5] AS channel, f[6] AS action,
    CASE WHEN coalesce(f[6], '') = '' THEN 'short_line'
        WHEN parsed IS NULL OR year(parsed) < 1 THEN 'bad_time' END AS reject_reason
FROM timed
