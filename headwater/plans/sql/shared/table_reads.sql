-- Each table that a run reads, once.
SELECT DISTINCT run_id, pipeline_name, started_at, landed_at, table_name
FROM {{run_rows}}, unnest(inputs) AS listed(table_name)
WHERE table_name IS NOT NULL
