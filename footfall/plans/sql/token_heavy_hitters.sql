SELECT token, count(*) AS count_estimate, (sum(count(*)) OVER ())::BIGINT AS all_tokens
FROM line_tokens
GROUP BY token
QUALIFY count_estimate * 200 >= all_tokens
