WITH moments AS (
    SELECT session_start AS moment FROM visits UNION SELECT day::TIMESTAMP FROM access_lines
)
SELECT moment::DATE AS day, count(*) AS peak_sessions, moment AS peak_at
FROM moments JOIN visits ON moment BETWEEN session_start AND session_end
GROUP BY moment
QUALIFY row_number() OVER (PARTITION BY moment::DATE ORDER BY count(*) DESC, moment) = 1
