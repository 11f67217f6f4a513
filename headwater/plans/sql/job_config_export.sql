SELECT job, entity, pipeline_name, fetch_id IS NOT NULL AS saved, fetch_id,
       if(saved, job || '/' || entity || '/' || pipeline_name || '.json', NULL) AS path,
       body ->> '$.lastUpdatedDatetime' AS last_updated
FROM {{job_members}} LEFT JOIN {{current_documents}} USING (pipeline_name)
