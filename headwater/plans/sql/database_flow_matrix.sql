SELECT lower(split_part(table_name, '.', 1)) AS database_name, upstream_database,
       count(DISTINCT [table_name, upstream_table_name]) AS edges,
       count(DISTINCT table_name) AS target_tables,
       count(DISTINCT run_id) AS runs,
       excluded
FROM {{run_pairs}}
GROUP BY ALL
