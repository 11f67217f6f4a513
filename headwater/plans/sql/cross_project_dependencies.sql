WITH projects AS (SELECT pipeline_name, project_asset_id FROM {{config_flat_inventory}}),
consumers AS (
    SELECT DISTINCT table_name, pipeline_name, project_asset_id AS reader_project
    FROM {{table_reads}} JOIN projects USING (pipeline_name)
),
producers AS (
    SELECT DISTINCT table_name, project_asset_id AS writer_project
    FROM {{table_writes}} JOIN projects USING (pipeline_name)
)
SELECT reader_project, writer_project,
       count(DISTINCT table_name) AS shared_tables, count(DISTINCT pipeline_name) AS readers
FROM consumers JOIN producers USING (table_name)
WHERE reader_project <> writer_project
GROUP BY ALL
