FROM {{usable_fetches}}
QUALIFY row_number() OVER (PARTITION BY pipeline_name ORDER BY fetched_at DESC, fetch_id DESC) = 1
