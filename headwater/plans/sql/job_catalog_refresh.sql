WITH documents AS (
    SELECT pipeline_name, fetch_id,
           body ->> '$.collectionConfiguration.collectionName' AS collection_name
    FROM {{current_documents}}
),
candidates AS (
    SELECT job, entity, pipeline_name, true AS listed FROM {{job_members}}
    UNION
    SELECT job, entity, documents.pipeline_name, false
    FROM {{job_mentions}} JOIN documents ON collection_name = entity
)
SELECT job, entity, pipeline_name,
       CASE WHEN count(*) = 2 THEN 'KEPT'
            WHEN NOT bool_or(listed) THEN 'ADDED'
            WHEN count(fetch_id) = 0 THEN 'UNVERIFIED'
            ELSE 'REMOVED' END AS action,
       collection_name
FROM candidates LEFT JOIN documents USING (pipeline_name)
GROUP BY job, entity, pipeline_name, collection_name
