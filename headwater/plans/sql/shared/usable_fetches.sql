SELECT DISTINCT * REPLACE (fetched_at AT TIME ZONE 'UTC' AS fetched_at)
FROM config_fetches
WHERE http_status < 400 AND if(json_valid(body), body ->> '$.pipelineName', NULL) = pipeline_name
