WITH snapshots AS (
    SELECT crawl_id, pipeline_name, fetch_id, content
    FROM (SELECT DISTINCT crawl_id, pipeline_name FROM config_fetches)
    LEFT JOIN {{valued_fetches}} USING (crawl_id, pipeline_name)
    QUALIFY row_number() OVER (
        PARTITION BY crawl_id, pipeline_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
steps AS (
    SELECT crawl_id AS later, lag(crawl_id) OVER (ORDER BY started_at, crawl_id) AS earlier
    FROM crawls QUALIFY earlier IS NOT NULL
)
SELECT later AS crawl_id, pipeline_name,
       CASE WHEN a.crawl_id IS NULL AND b.fetch_id IS NOT NULL THEN 'ADDED'
            WHEN b.crawl_id IS NULL AND a.fetch_id IS NOT NULL THEN 'REMOVED'
            WHEN a.content <> b.content THEN 'CHANGED' END AS change,
       a.fetch_id AS old_fetch_id, b.fetch_id AS new_fetch_id
FROM (FROM snapshots JOIN steps ON crawl_id = earlier) AS a
FULL JOIN (FROM snapshots JOIN steps ON crawl_id = later) AS b USING (later, pipeline_name)
WHERE change IS NOT NULL
