WITH RECURSIVE shares AS MATERIALIZED (
    SELECT source, target, weight / sum(weight) OVER (PARTITION BY source) AS share FROM followed_links
), paths AS MATERIALIZED (
    SELECT path, path NOT IN (SELECT source FROM shares) AS is_dead_end, count(*) OVER () AS n
    FROM (SELECT source AS path FROM shares UNION SELECT target FROM shares)
), scores AS (
    SELECT 0 AS iteration, path, is_dead_end, n, 1 / n AS score FROM paths
    UNION ALL
    SELECT iteration + 1, path, is_dead_end, n,
        0.15 / n + 0.85 * (coalesce(inflow, 0) + sum(score * is_dead_end::INTEGER) OVER () / n)
    FROM scores LEFT JOIN (
        SELECT target, sum(score * share) AS inflow FROM scores JOIN shares ON source = path GROUP BY target
    ) ON target = path
    WHERE iteration < 20
)
SELECT path, score FROM scores WHERE iteration = 20
