SELECT DISTINCT table_name, upstream_table_name FROM {{run_pairs}} WHERE NOT excluded
