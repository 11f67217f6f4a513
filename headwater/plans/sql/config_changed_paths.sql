WITH leaves AS {{document_leaves}},
pairs AS (
    SELECT pipeline_name, fetch_id AS later,
           lag(fetch_id) OVER (PARTITION BY pipeline_name ORDER BY fetched_at, fetch_id) AS earlier
    FROM {{usable_fetches}} QUALIFY earlier IS NOT NULL
)
SELECT later AS fetch_id, path, pipeline_name, a.leaf AS old_value, b.leaf AS new_value
FROM (FROM pairs JOIN leaves ON fetch_id = earlier) AS a
FULL JOIN (FROM pairs JOIN leaves ON fetch_id = later) AS b USING (later, pipeline_name, path)
WHERE a.kind IS DISTINCT FROM b.kind OR a.leaf <> b.leaf
