WITH RECURSIVE edges AS {{metadata_edges}},
walk(start_table, affected_table, level) AS (
    SELECT table_name, table_name, 0::BIGINT FROM start_tables
    UNION
    SELECT start_table, table_name, level + 1
    FROM walk JOIN edges ON upstream_table_name = affected_table
    WHERE level < 10
)
SELECT start_table, affected_table, min(level) AS level,
       affected_table IN (FROM start_tables) AS is_start
FROM walk
WHERE start_table <> affected_table
GROUP BY start_table, affected_table
