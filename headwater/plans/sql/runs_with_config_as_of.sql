SELECT run_id, run.pipeline_name, started_at, fetch_id,
       body ->> '$.owner' AS owner,
       body ->> '$.runtimeConfiguration.clusterName' AS cluster_name,
       try_cast(body ->> '$.soxPipeline' AS BOOLEAN) AS sox
FROM {{run_rows}} AS run
LEFT JOIN {{usable_fetches}} AS document
    ON document.pipeline_name = run.pipeline_name AND fetched_at <= started_at
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY fetched_at DESC, fetch_id DESC) = 1
