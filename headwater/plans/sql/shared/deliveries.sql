-- The document that each crawl delivers for each production pipeline of the organisation.
SELECT crawl_id, project.project_name, pipeline_name, document.fetch_id, document.body
FROM {{listed_projects}} AS project
JOIN {{listed_pipelines}} AS page USING (crawl_id, project_asset_id)
JOIN {{usable_fetches}} AS document USING (crawl_id, pipeline_name)
WHERE git_org = 'data-finance' AND environment = 'PRD' AND project.project_name IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY crawl_id, project.project_name, pipeline_name
    ORDER BY document.fetched_at DESC, document.fetch_id DESC) = 1
