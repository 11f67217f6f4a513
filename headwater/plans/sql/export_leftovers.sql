WITH newest AS (SELECT last(crawl_id ORDER BY started_at, crawl_id) FROM crawls),
listed AS (
    SELECT project_name, pipeline_name
    FROM {{listed_projects}} JOIN {{listed_pipelines}} USING (crawl_id, project_asset_id)
    WHERE git_org = 'data-finance' AND environment = 'PRD' AND crawl_id = (FROM newest)
)
SELECT file.project_name, pipeline_name, crawl_id,
       CASE bool_or(listed.project_name = file.project_name)
            WHEN true THEN 'NO_DOCUMENT' WHEN false THEN 'MOVED' ELSE 'UNLISTED' END AS reason
FROM {{config_export_refresh}} AS file LEFT JOIN listed USING (pipeline_name)
WHERE crawl_id <> (FROM newest)
GROUP BY 1, 2, 3
