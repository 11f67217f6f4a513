WITH triples AS (
    SELECT datamart_table AS start_table, intermediate_target AS table_name,
           upstream_dependence AS upstream, min(level) AS level
    FROM {{lineage_report}} GROUP BY ALL
),
last_runs AS (
    SELECT table_name, upstream_table_name AS upstream, run_id FROM {{run_pairs}}
    QUALIFY row_number() OVER (
        PARTITION BY table_name, upstream_table_name, pipeline_name
        ORDER BY started_at DESC NULLS LAST, run_id DESC) = 1
)
SELECT start_table, table_name, upstream, pipeline_name, level, run_id, started_at, fetch_id
FROM triples
JOIN last_runs USING (table_name, upstream)
JOIN {{runs_with_config_as_of}} AS configured USING (run_id)
