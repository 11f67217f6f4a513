SELECT crawl_id, project_asset_id, environment,
       count(DISTINCT pipeline_name) AS listed,
       count(DISTINCT pipeline_name) FILTER (page_number = 0 AND place <= 1500) AS reached,
       listed - reached AS lost,
       count(DISTINCT page_number) AS page_count
FROM {{listed_pipelines}}
GROUP BY 1, 2, 3
