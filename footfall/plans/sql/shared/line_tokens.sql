SELECT line_no, make_timestamp(epoch_us(received_at)) AS received_at,
    unnest(string_split(rtrim(line, ','), ',')) AS token
FROM token_lines
WHERE line = '' OR rtrim(line, ',') <> ''
