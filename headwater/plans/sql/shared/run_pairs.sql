-- Each run's first output with each different input.
SELECT DISTINCT run_id, pipeline_name, started_at, landed_at,
       outputs[1] AS table_name, upstream_table_name,
       lower(split_part(upstream_table_name, '.', 1)) AS upstream_database,
       upstream_database LIKE 'finance_sandbox%'
           OR upstream_database LIKE 'finance_stg%' AS excluded
FROM {{run_rows}}, unnest(inputs) AS listed(upstream_table_name)
WHERE outputs[1] <> upstream_table_name
