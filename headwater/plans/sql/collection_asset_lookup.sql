WITH assets AS (
    SELECT collection_name,
           if(json_valid(body), body ->> '$.assetConfiguration.assetId', NULL)
               AS collection_asset_id
    FROM collection_fetches
    WHERE http_status < 400 AND collection_asset_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY collection_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
),
pipelines AS (
    SELECT pipeline_name, body ->> '$.collectionConfiguration.collectionName' AS collection_name
    FROM {{current_documents}}
)
SELECT pipeline_name, collection_name, collection_asset_id,
       CASE WHEN collection_name IS NULL THEN 'NO_COLLECTION'
            WHEN collection_asset_id IS NULL THEN 'UNKNOWN'
            ELSE 'FOUND' END AS status
FROM pipelines LEFT JOIN assets USING (collection_name)
