WITH RECURSIVE edges AS {{export_edges}},
hidden AS (
    FROM {{export_tables}}
    WHERE lower(split_part(table_name, '.', 1)) LIKE 'finance_sandbox%'
       OR lower(split_part(table_name, '.', 1)) LIKE 'finance_stg%'
),
routes(route) AS (
    SELECT [tgt, src] FROM edges WHERE tgt NOT IN (FROM hidden)
    UNION ALL
    SELECT list_append(route, src)
    FROM routes JOIN edges ON tgt = route[-1]
    WHERE tgt IN (FROM hidden) AND NOT list_contains(route, src)
)
SELECT route[1] AS table_name, route[-1] AS upstream_table_name,
       min(len(route)) - 2 AS hidden_tables
FROM routes
WHERE route[-1] NOT IN (FROM hidden)
GROUP BY 1, 2
