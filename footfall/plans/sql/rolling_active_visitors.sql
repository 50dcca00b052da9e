WITH seen AS (SELECT DISTINCT day, agent_ip FROM access_lines)
SELECT days.day, count(DISTINCT agent_ip) FILTER (seen.day = days.day) AS uv_1,
    count(DISTINCT agent_ip) FILTER (seen.day > days.day - 7) AS uv_7, count(DISTINCT agent_ip) AS uv_28,
    uv_1 / uv_28 AS stickiness
FROM (SELECT DISTINCT day FROM seen) AS days JOIN seen ON seen.day BETWEEN days.day - 27 AND days.day
GROUP BY days.day
