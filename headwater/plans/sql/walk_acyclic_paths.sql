WITH RECURSIVE edges AS {{edges_scoped}},
routes(route) AS (
    SELECT DISTINCT [table_name] FROM start_tables
    UNION ALL
    SELECT list_append(route, upstream_table_name)
    FROM routes JOIN edges ON table_name = route[-1]
    WHERE len(route) <= 10 AND NOT list_contains(route, upstream_table_name)
)
SELECT route[1] AS start_table, route[-1] AS upstream, len(route) - 1 AS level,
       array_to_string(route, ' > ') AS path
FROM routes
WHERE len(route) > 1
