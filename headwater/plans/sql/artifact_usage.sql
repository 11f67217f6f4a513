WITH uses AS (
    SELECT pipeline_name, project_asset_id, sox,
           if(contains(split_part(artifact_url, '/', -1), ':'),
              split_part(artifact_url, ':', -1), NULL) AS tag,
           left(artifact_url, len(artifact_url) - coalesce(len(tag) + 1, 0)) AS image
    FROM {{config_processors}} JOIN {{config_flat_inventory}} USING (pipeline_name)
    WHERE artifact_url IS NOT NULL
)
SELECT image, tag,
       count(*) AS processors,
       count(DISTINCT pipeline_name) AS configs,
       count(DISTINCT project_asset_id) AS projects,
       count(DISTINCT pipeline_name) FILTER (sox) AS sox_configs
FROM uses
GROUP BY ALL
