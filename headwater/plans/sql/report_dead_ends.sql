SELECT hidden.table_name,
       count(DISTINCT listed.table_name) AS listed_readers,
       count(DISTINCT hidden.upstream_table_name) AS hidden_upstreams
FROM {{edges_scoped}} AS listed
JOIN {{metadata_edges}} AS hidden ON hidden.table_name = listed.upstream_table_name
WHERE lower(hidden.table_name) NOT IN (FROM start_tables)
GROUP BY ALL
