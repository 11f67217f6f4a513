WITH RECURSIVE edges AS {{metadata_edges}},
walk(start_table, upstream, level) AS (
    SELECT lower(table_name), lower(table_name), 0::BIGINT FROM start_tables
    UNION
    SELECT start_table, lower(upstream_table_name), level + 1
    FROM walk JOIN edges ON lower(table_name) = upstream
    WHERE level < 10
)
SELECT start_table, upstream, min(level) AS level
FROM walk
WHERE start_table <> upstream
GROUP BY ALL
