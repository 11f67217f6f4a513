WITH numbered AS (
    SELECT *, 1 + count(*) FILTER (differs) OVER (
        PARTITION BY pipeline_name ORDER BY fetched_at, fetch_id) AS version
    FROM {{successive_fetches}}
)
SELECT pipeline_name, version,
       first(fetch_id ORDER BY fetched_at, fetch_id) AS fetch_id,
       min(fetched_at) AS valid_from,
       lead(min(fetched_at)) OVER (PARTITION BY pipeline_name ORDER BY version) AS valid_to,
       count(*) AS fetches
FROM numbered
GROUP BY pipeline_name, version
