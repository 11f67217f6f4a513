SELECT table_name, upstream_table_name, count(*) AS runs,
       min(started_at) AS first_seen, max(started_at) AS last_seen
FROM {{run_pairs}}
WHERE NOT excluded
GROUP BY ALL
