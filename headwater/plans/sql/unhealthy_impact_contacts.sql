SELECT pipeline_name, start_table, min(level) AS level,
       coalesce(nullif(body ->> '$.pipelineNotificationInfo.errorEmail', ''),
                nullif(body ->> '$.pipelineNotificationInfo.email', ''),
                nullif(body ->> '$.ownerEmail', '')) AS contact
FROM {{start_scope}}
JOIN (SELECT DISTINCT table_name, pipeline_name FROM {{table_writes}}) USING (table_name)
JOIN {{current_documents}} USING (pipeline_name)
WHERE (body ->> '$.health') = 'UNHEALTHY'
GROUP BY ALL
