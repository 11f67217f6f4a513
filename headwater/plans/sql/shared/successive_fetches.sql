SELECT pipeline_name, fetch_id, fetched_at,
       lag(fetch_id) OVER in_order AS previous_fetch_id,
       content <> lag(content) OVER in_order AS differs
FROM {{valued_fetches}}
WINDOW in_order AS (PARTITION BY pipeline_name ORDER BY fetched_at, fetch_id)
