WITH RECURSIVE edges AS {{export_edges}},
distances AS {{upstream_closure}},
routes(route) AS (
    SELECT DISTINCT [table_name] FROM start_tables
    UNION ALL
    SELECT list_append(route, src)
    FROM routes
    JOIN edges ON tgt = route[-1]
    JOIN distances ON table_name = route[1] AND upstream = src AND level = len(route)
)
SELECT route[1] AS start_table, route[-1] AS root_source, len(route) - 1 AS level,
       array_to_string(min(route), ' > ') AS path
FROM routes
WHERE len(route) > 1 AND route[-1] NOT IN (SELECT tgt FROM edges)
GROUP BY 1, 2, 3
