SELECT datamart_table AS start_table, upstream_dependence AS upstream, min(level) AS level
FROM {{lineage_report}}
WHERE datamart_table <> upstream_dependence
GROUP BY ALL
