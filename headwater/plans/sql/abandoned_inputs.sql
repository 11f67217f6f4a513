WITH switched_off AS (
    SELECT pipeline_name FROM {{current_documents}}
    WHERE 'true' IN (body ->> '$.archived', body ->> '$.scheduleSuspended')
),
readers AS (
    SELECT table_name, count(DISTINCT pipeline_name) AS active_readers
    FROM {{table_reads}} JOIN {{config_flat_inventory}} USING (pipeline_name)
    WHERE live AND pipeline_name NOT IN (FROM switched_off)
    GROUP BY ALL
)
SELECT table_name, active_readers,
       count(DISTINCT pipeline_name) AS writers, min(pipeline_name) AS first_writer
FROM readers JOIN {{table_writes}} USING (table_name)
WHERE pipeline_name IS NOT NULL
GROUP BY table_name, active_readers
HAVING bool_and(pipeline_name IN (FROM switched_off))
