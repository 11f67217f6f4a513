SELECT reader, writer, count(*) AS shared_tables, min(table_name) AS first_table
FROM (SELECT DISTINCT pipeline_name AS reader, table_name FROM {{table_reads}})
JOIN (SELECT DISTINCT pipeline_name AS writer, table_name FROM {{table_writes}}) USING (table_name)
WHERE reader <> writer
GROUP BY ALL
