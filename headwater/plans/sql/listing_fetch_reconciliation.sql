WITH listed AS (
    SELECT crawl_id, pipeline_name, list(environment) AS environments
    FROM {{listed_pipelines}} GROUP BY ALL
),
asked AS (SELECT crawl_id, pipeline_name, count(*) AS calls FROM config_fetches GROUP BY ALL),
usable AS (
    SELECT crawl_id, pipeline_name, last(body ORDER BY fetched_at, fetch_id) AS body
    FROM {{usable_fetches}} GROUP BY ALL
)
SELECT crawl_id, pipeline_name,
       CASE WHEN environments IS NULL THEN 'NOT_LISTED'
            WHEN calls IS NULL THEN 'NOT_FETCHED'
            WHEN body IS NULL THEN 'FETCH_FAILED'
            WHEN list_contains(environments, body ->> '$.runtimeConfiguration.environment')
                 IS NOT TRUE THEN 'ENVIRONMENT_DIFFERS' END AS problem
FROM listed
FULL JOIN usable USING (crawl_id, pipeline_name)
LEFT JOIN asked USING (crawl_id, pipeline_name)
WHERE problem IS NOT NULL
