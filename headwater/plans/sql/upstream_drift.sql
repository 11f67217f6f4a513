WITH RECURSIVE edges AS (
    SELECT DISTINCT started_at >= TIMESTAMP '2025-03-10' AS later, table_name, upstream_table_name
    FROM {{run_pairs}} WHERE NOT excluded
),
walk(is_later, start_table, upstream, level) AS (
    SELECT unnest([false, true]), table_name, table_name, 0::BIGINT FROM start_tables
    UNION
    SELECT is_later, start_table, upstream_table_name, level + 1
    FROM walk JOIN edges ON table_name = upstream AND later = is_later
    WHERE level < 10
),
levels AS (
    SELECT start_table, upstream,
           min(level) FILTER (NOT is_later) AS old_level, min(level) FILTER (is_later) AS new_level
    FROM walk GROUP BY ALL
)
SELECT start_table, upstream,
       CASE WHEN old_level IS NULL THEN 'GAINED'
            WHEN new_level IS NULL THEN 'LOST'
            ELSE 'MOVED' END AS change,
       old_level, new_level
FROM levels
WHERE old_level IS DISTINCT FROM new_level
