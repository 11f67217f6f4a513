SELECT table_name,
       lower(split_part(table_name, '.', 1)) AS database_name,
       count(DISTINCT guid) AS guids,
       min(parsed ->> '$.type') AS dataset_type,
       count(DISTINCT run_id) FILTER (role = 'OBSERVED_INPUT') AS read_runs,
       count(DISTINCT run_id) FILTER (role = 'OBSERVED_OUTPUT') AS write_runs,
       count(DISTINCT run_id) FILTER (role = 'DECLARED_OUTPUT') AS declared_runs,
       max(started_at) AS last_seen
FROM {{dataset_references}}
WHERE table_name IS NOT NULL
GROUP BY table_name
