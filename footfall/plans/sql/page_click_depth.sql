WITH RECURSIVE links AS MATERIALIZED (
    SELECT source, target FROM followed_links
), reached (path, depth) USING KEY (path) AS (
    SELECT '/', 0
    UNION ALL
    SELECT DISTINCT target, depth + 1
    FROM reached JOIN links ON source = path
    WHERE target NOT IN (SELECT path FROM recurring.reached)
)
SELECT path, depth
FROM (SELECT source AS path FROM links UNION SELECT target FROM links) LEFT JOIN reached USING (path)
