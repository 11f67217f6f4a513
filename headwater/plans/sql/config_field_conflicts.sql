WITH twins(setting, top_path, nested_path) AS (
    VALUES ('CLUSTER', '$.clusterName', '$.runtimeConfiguration.clusterName'),
           ('SUSPENDED', '$.scheduleSuspended',
            '$.executionContext.schedulerInfo.scheduleSuspended'),
           ('PROJECT_ID', '$.projectAssetID', '$.assetConfiguration.projectAssetId'),
           ('ASSET_ID', '$.pipelineAssetID', '$.assetConfiguration.assetId')
)
SELECT pipeline_name, setting, body ->> top_path AS top_value, body ->> nested_path AS nested_value
FROM {{current_documents}}, twins
WHERE top_value <> nested_value
