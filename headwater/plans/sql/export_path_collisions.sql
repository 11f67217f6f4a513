SELECT crawl_id, project_name, pipeline_name,
       count(DISTINCT project_asset_id) AS projects,
       min(project_asset_id) AS least_asset_id,
       max(project_asset_id) AS greatest_asset_id
FROM {{listed_projects}} JOIN {{listed_pipelines}} USING (crawl_id, project_asset_id)
WHERE project_name IS NOT NULL
GROUP BY ALL
HAVING projects > 1
