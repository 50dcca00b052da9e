SELECT 'Counter' AS row_key, token, count(*) AS total
FROM (
    SELECT unnest(string_split(rtrim(line, ','), ',')) AS token
    FROM forum_messages
    WHERE line = '' OR rtrim(line, ',') <> ''
)
GROUP BY token
