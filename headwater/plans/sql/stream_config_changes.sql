WITH arrivals AS {{valued_fetches}},
accepted AS (
    FROM arrivals AS own
    WHERE NOT EXISTS (
        FROM arrivals
        WHERE pipeline_name = own.pipeline_name
          AND (landed_at, fetch_id) < (own.landed_at, own.fetch_id)
          AND (fetched_at, fetch_id) > (own.fetched_at, own.fetch_id))
)
SELECT fetch_id, pipeline_name,
       if(lag(fetch_id) OVER in_order IS NULL, 'ADDED', 'CHANGED') AS change,
       lag(fetch_id) OVER in_order AS previous_fetch_id
FROM accepted
WINDOW in_order AS (PARTITION BY pipeline_name ORDER BY landed_at, fetch_id)
QUALIFY content IS DISTINCT FROM lag(content) OVER in_order
