WITH fields AS (
    SELECT *, string_split(line, chr(9)) AS f FROM access_messages
), timed AS (
    SELECT *,
        CASE WHEN regexp_full_match(split_part(f[2], ' ', 1),
                '[0-9]{1,2}/[A-Za-z]{3}/[0-9]{4}:([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
            THEN try_strptime(split_part(f[2], ' ', 1), '%d/%b/%Y:%H:%M:%S') END AS parsed
    FROM fields
)
SELECT topic, shard_no, log_offset, msg_key, line, make_timestamp(epoch_us(received_at)) AS received_at,
    f[1] AS ip, parsed AS ts, f[3] AS request,
    CASE WHEN regexp_full_match(f[4], '[0-9]{3}') THEN TRY_CAST(f[4] AS INTEGER) END AS status,
    CASE WHEN regexp_full_match(f[5], '[0-9]{1,18}') THEN TRY_CAST(f[5] AS BIGINT) END AS bytes_sent,
    f[6] AS referer, f[7] AS browser, f[8] AS agent_ip,
    CASE WHEN coalesce(f[1], '') = '' THEN 'empty_ip'
        WHEN f[1] = 'No match!!!' THEN 'no_match'
        WHEN coalesce(f[8], '') = '' THEN 'short_line'
        WHEN parsed IS NULL OR year(parsed) < 1 THEN 'bad_time' END AS reject_reason
FROM timed
