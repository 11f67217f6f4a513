WITH changed AS (
    SELECT pipeline_name, count(*) AS changes, max(fetched_at) AS last_change_at
    FROM {{successive_fetches}} WHERE differs GROUP BY ALL
)
SELECT pipeline_name, start_table, min(level) AS level, changes, last_change_at
FROM {{start_scope}}
JOIN (SELECT DISTINCT table_name, pipeline_name FROM {{table_writes}}) USING (table_name)
JOIN changed USING (pipeline_name)
GROUP BY ALL
