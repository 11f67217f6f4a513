SELECT table_name, upstream_table_name, count(*) AS runs, count(DISTINCT pipeline_name) AS writers
FROM {{run_pairs}}
WHERE NOT excluded
GROUP BY ALL
