SELECT pipeline_name, fetch_id, fetched_at,
       lag(fetch_id) OVER in_order AS undone_fetch_id,
       first_value(fetch_id) OVER same_content AS original_fetch_id
FROM {{valued_fetches}}
WINDOW in_order AS (PARTITION BY pipeline_name ORDER BY fetched_at, fetch_id),
       same_content AS (PARTITION BY pipeline_name, content ORDER BY fetched_at, fetch_id)
QUALIFY content <> lag(content) OVER in_order AND fetch_id <> original_fetch_id
