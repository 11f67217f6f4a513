WITH activity AS (
    SELECT pipeline_name, count(DISTINCT run_id) AS run_count, max(started_at) AS last_run_at
    FROM {{run_rows}} WHERE pipeline_name IS NOT NULL GROUP BY ALL
),
documents AS (
    SELECT pipeline_name, live, updated_at,
           ('true' IN (body ->> '$.archived', body ->> '$.scheduleSuspended')) IS TRUE AS is_off
    FROM {{current_documents}} JOIN {{config_flat_inventory}} USING (pipeline_name)
)
SELECT pipeline_name,
       CASE WHEN is_off IS NULL THEN 'NO_DOCUMENT'
            WHEN live AND NOT is_off AND run_count IS NULL THEN 'NEVER_RAN'
            WHEN is_off AND last_run_at > updated_at THEN 'RAN_WHILE_OFF' END AS problem,
       coalesce(run_count, 0) AS runs, last_run_at
FROM activity FULL JOIN documents USING (pipeline_name)
WHERE problem IS NOT NULL
