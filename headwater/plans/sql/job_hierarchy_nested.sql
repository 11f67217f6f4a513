WITH branches AS (
    SELECT job, entity, list(pipeline_name ORDER BY pipeline_name) AS pipelines
    FROM {{job_members}} GROUP BY ALL
),
records AS (
    SELECT job, list(struct_pack(entity, pipelines) ORDER BY entity) AS entities,
           list_unique(flatten(list(pipelines))) AS members
    FROM branches GROUP BY job
)
SELECT job, coalesce(to_json(entities)::VARCHAR, '[]') AS entities_json,
       coalesce(len(entities), 0) AS entity_count, coalesce(members, 0)::BIGINT AS member_count
FROM (SELECT DISTINCT job FROM job_catalog) LEFT JOIN records USING (job)
