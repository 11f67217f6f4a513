SELECT pipeline_name, fetch_id,
       body ->> '$.assetConfiguration.projectName' AS project_name,
       body ->> '$.assetConfiguration.tier' AS tier,
       body ->> '$.assetConfiguration.lifecycle' AS asset_lifecycle,
       body ->> '$.runtimeConfiguration.environment' AS environment,
       body ->> '$.runtimeConfiguration.clusterName' AS cluster_name,
       body ->> '$.runtimeConfiguration.runtimeEngine' AS runtime_engine,
       body ->> '$.projectAssetID' AS project_asset_id,
       body ->> '$.owner' AS owner,
       body ->> '$.lifecycle' AS lifecycle,
       body ->> '$.health' AS health,
       try_cast(body ->> '$.live' AS BOOLEAN) AS live,
       try_cast(body ->> '$.soxPipeline' AS BOOLEAN) AS sox,
       try_cast(body ->> '$.slaDuration' AS BIGINT) AS sla_duration,
       try_cast(body ->> '$.createdDatetime' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS created_at,
       try_cast(body ->> '$.lastUpdatedDatetime' AS TIMESTAMPTZ) AT TIME ZONE 'UTC' AS updated_at,
       coalesce(json_array_length(body, '$.processorsList'), 0)::INT AS processor_count
FROM {{current_documents}}
