SELECT DISTINCT fetch_id AS page_fetch_id, pipeline_name, crawl_id, fetched_at AS listed_at
FROM {{listed_pipelines}} AS page
WHERE NOT EXISTS (
    FROM {{usable_fetches}}
    WHERE crawl_id = page.crawl_id AND pipeline_name = page.pipeline_name
      AND fetched_at BETWEEN page.fetched_at AND page.fetched_at + INTERVAL 30 MINUTE)
