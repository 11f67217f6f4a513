SELECT crawl_id, fetch_id, fetched_at AT TIME ZONE 'UTC' AS fetched_at, place,
       entry ->> '$.assetId' AS project_asset_id,
       entry ->> '$.name' AS project_name,
       entry ->> '$.gitOrg' AS git_org
FROM project_listings,
     unnest(if(json_valid(body), json_extract(body, '$[*]'), NULL))
     WITH ORDINALITY AS entries(entry, place)
WHERE http_status < 400 AND project_asset_id IS NOT NULL
