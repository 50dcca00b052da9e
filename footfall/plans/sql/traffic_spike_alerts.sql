WITH minutes AS (
    SELECT date_trunc('minute', ts) AS minute_start, count(*) AS pv, count(DISTINCT agent_ip) AS uv
    FROM access_lines
    GROUP BY minute_start
), compared AS (
    SELECT *, coalesce(sum(pv) OVER (
        ORDER BY minute_start RANGE BETWEEN INTERVAL 60 MINUTE PRECEDING AND INTERVAL 1 MINUTE PRECEDING), 0)
        AS earlier
    FROM minutes
)
SELECT minute_start, pv, uv, earlier / 60 AS baseline FROM compared WHERE pv >= 5 AND pv * 20 > earlier
