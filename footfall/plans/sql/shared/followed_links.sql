SELECT split_part(substr(referer, length('https://portal.example') + 1), '?', 1) AS source, path AS target,
    count(*) AS weight
FROM access_lines
WHERE starts_with(referer, 'https://portal.example/') AND source <> path
GROUP BY ALL
