SELECT token, count(*) AS total FROM line_tokens GROUP BY token
