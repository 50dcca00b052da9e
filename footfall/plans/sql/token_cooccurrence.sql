WITH present AS (
    SELECT line_no, token, count(*) OVER (PARTITION BY token) AS lines
    FROM (SELECT DISTINCT line_no, token FROM line_tokens WHERE token <> '')
)
SELECT a.token AS token_a, b.token AS token_b, count(*) AS lines_both, a.lines AS lines_a, b.lines AS lines_b,
    count(*)::DOUBLE * (SELECT count(DISTINCT line_no) FROM present) / (a.lines::DOUBLE * b.lines) AS lift
FROM present AS a JOIN present AS b ON a.line_no = b.line_no AND a.token < b.token
GROUP BY a.token, b.token, a.lines, b.lines
HAVING count(*) >= 3
