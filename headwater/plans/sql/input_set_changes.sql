WITH runs AS (
    SELECT DISTINCT run_id, pipeline_name, started_at, [lower(name) FOR name IN inputs] AS names
    FROM {{run_rows}}
    WHERE pipeline_name IS NOT NULL AND started_at IS NOT NULL
      AND len(inputs) > 0 AND list_count(inputs) = len(inputs)
),
pairs AS (
    SELECT *, lag(run_id) OVER in_order AS previous_run_id, lag(names) OVER in_order AS old_names
    FROM runs
    WINDOW in_order AS (PARTITION BY pipeline_name ORDER BY started_at, run_id)
)
SELECT DISTINCT run_id, table_name, pipeline_name, previous_run_id,
       if(list_contains(names, table_name), 'ADDED', 'REMOVED') AS change
FROM pairs, unnest(names || old_names) AS either(table_name)
WHERE list_contains(names, table_name) <> list_contains(old_names, table_name)
