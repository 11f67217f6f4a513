WITH pipelines AS (SELECT pipeline_name, environment FROM {{config_flat_inventory}}),
readers AS (
    SELECT table_name, count(DISTINCT pipeline_name) AS production_readers
    FROM {{table_reads}} JOIN pipelines USING (pipeline_name)
    WHERE environment = 'PRD'
    GROUP BY ALL
),
writers AS (
    SELECT table_name,
           count(DISTINCT pipeline_name) FILTER (environment = 'PRD') AS production_writers,
           count(DISTINCT pipeline_name) FILTER (environment <> 'PRD') AS outside_writers,
           min(pipeline_name) FILTER (environment <> 'PRD') AS first_outside_writer
    FROM {{table_writes}} JOIN pipelines USING (pipeline_name)
    GROUP BY ALL
)
FROM readers JOIN writers USING (table_name) WHERE outside_writers > 0
