WITH projects AS (
    SELECT DISTINCT crawl_id, project_asset_id FROM {{listed_projects}}
    WHERE git_org = 'data-finance'
),
pipelines AS (
    SELECT DISTINCT crawl_id, pipeline_name
    FROM {{listed_pipelines}} AS listed JOIN projects USING (crawl_id, project_asset_id)
    WHERE environment = 'PRD'
),
calls(crawl_id, endpoint, target, page_number, fetch_id, fetched_at, good) AS (
    SELECT crawl_id, 'PAGES', project_asset_id, page_number, fetch_id, fetched_at,
           http_status < 400 AND json_type(if(json_valid(body), body, NULL), '$.content') = 'ARRAY'
    FROM listing_pages JOIN projects USING (crawl_id, project_asset_id) WHERE environment = 'PRD'
    UNION
    SELECT crawl_id, 'PAGES', project_asset_id, 0, NULL, NULL, NULL FROM projects
    UNION
    SELECT crawl_id, 'CONFIGS', pipeline_name, NULL, fetch_id, fetched_at,
           fetch_id IN (SELECT fetch_id FROM {{usable_fetches}})
    FROM pipelines LEFT JOIN config_fetches USING (crawl_id, pipeline_name)
)
SELECT crawl_id, endpoint, target, page_number, count(fetch_id) AS attempts,
       last(fetch_id ORDER BY fetched_at, fetch_id) FILTER (good) AS fetch_id,
       CASE WHEN bool_or(good) THEN 'DONE'
            WHEN attempts = 0 THEN 'UNSENT' ELSE 'FAILED' END AS status
FROM calls
GROUP BY crawl_id, endpoint, target, page_number
