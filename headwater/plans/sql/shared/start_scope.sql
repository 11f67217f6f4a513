-- Each start table at level 0 and the tables within ten export edges upstream of it.
SELECT table_name AS start_table, table_name, 0::BIGINT AS level FROM start_tables
UNION
SELECT table_name, upstream, level FROM {{upstream_closure}}
WHERE level <= 10 AND table_name IN (FROM start_tables)
