-- Each table that a run writes, once.
SELECT DISTINCT run_id, pipeline_name, started_at, landed_at, table_name
FROM {{run_rows}}, unnest(outputs) AS listed(table_name)
WHERE table_name IS NOT NULL
