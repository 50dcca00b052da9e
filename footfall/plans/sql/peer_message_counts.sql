SELECT split_part(line, chr(9), 1) AS peer, count(*) AS messages
FROM access_messages
WHERE line IS NOT NULL
GROUP BY peer
