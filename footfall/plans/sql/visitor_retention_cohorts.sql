WITH members AS (
    SELECT agent_ip, min(day) AS cohort_day, count(*) OVER (PARTITION BY min(day)) AS cohort_size
    FROM access_lines
    GROUP BY agent_ip
)
SELECT cohort_day, (day - cohort_day)::INTEGER AS age_days, count(DISTINCT agent_ip) AS visitors, cohort_size,
    visitors / cohort_size AS retention
FROM access_lines JOIN members USING (agent_ip)
GROUP BY cohort_day, age_days, cohort_size
