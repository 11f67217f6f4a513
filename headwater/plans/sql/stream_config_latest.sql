SELECT project_name, pipeline_name, fetch_id, fetched_at, body
FROM {{usable_fetches}}
WHERE project_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY project_name, pipeline_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
