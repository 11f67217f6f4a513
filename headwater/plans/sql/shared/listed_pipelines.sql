WITH pages AS (
    SELECT *, if(json_valid(body), body, NULL) AS page FROM listing_pages WHERE http_status < 400
)
SELECT crawl_id, fetch_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at,
       project_asset_id, environment, page_number, place,
       entry ->> '$.pipelineName' AS pipeline_name
FROM pages, unnest(json_extract(page, '$.content[*]')) WITH ORDINALITY AS entries(entry, place)
WHERE try_cast(page ->> '$.numberOfElements' AS DOUBLE) > 0 AND pipeline_name IS NOT NULL
