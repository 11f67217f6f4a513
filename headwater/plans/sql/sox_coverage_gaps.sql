SELECT table_name, pipeline_name, if(fetch_id IS NULL, 'NO_DOCUMENT', 'NOT_FLAGGED') AS reason,
       count(DISTINCT start_table) AS start_count, min(level) AS level
FROM {{start_scope}}
JOIN (SELECT DISTINCT table_name, pipeline_name FROM {{table_writes}}) USING (table_name)
LEFT JOIN {{config_flat_inventory}} USING (pipeline_name)
WHERE pipeline_name IS NOT NULL AND sox IS NOT TRUE
GROUP BY ALL
