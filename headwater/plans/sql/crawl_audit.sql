WITH endpoints(endpoint, kind) AS (
    VALUES ('PROJECTS', 'ARRAY'), ('PAGES', 'OBJECT'), ('CONFIGS', 'OBJECT'),
           ('COLLECTIONS', 'OBJECT')
),
responses AS (
    SELECT *, if(json_valid(body), json_type(body), '') AS body_kind
    FROM (
        SELECT 'PROJECTS' AS endpoint, crawl_id, fetch_id, http_status, body FROM project_listings
        UNION SELECT 'PAGES', crawl_id, fetch_id, http_status, body FROM listing_pages
        UNION SELECT 'CONFIGS', crawl_id, fetch_id, http_status, body FROM config_fetches
        UNION SELECT 'COLLECTIONS', crawl_id, fetch_id, http_status, body FROM collection_fetches
    )
)
SELECT crawl_id, endpoint,
       strftime(started_at AT TIME ZONE 'Asia/Kolkata', '%Y_%m_%d_%H_%M_%S') AS run_stamp,
       count(fetch_id) AS calls,
       count(fetch_id) FILTER (http_status IS NULL) AS no_response,
       count(fetch_id) FILTER (http_status >= 400) AS http_errors,
       count(fetch_id) FILTER (http_status < 400 AND body_kind <> kind) AS unreadable,
       count(fetch_id) FILTER (http_status < 400 AND body_kind = kind) AS readable
FROM (FROM crawls, endpoints) LEFT JOIN responses USING (crawl_id, endpoint)
GROUP BY ALL
