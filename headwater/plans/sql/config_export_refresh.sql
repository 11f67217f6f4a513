SELECT project_name, pipeline_name, crawl_id, fetch_id,
       count(*) OVER (PARTITION BY project_name, pipeline_name) AS writes,
       body ->> '$.lastUpdatedDatetime' AS last_updated
FROM {{deliveries}} JOIN crawls USING (crawl_id)
QUALIFY row_number() OVER (
    PARTITION BY project_name, pipeline_name ORDER BY started_at DESC, crawl_id DESC) = 1
