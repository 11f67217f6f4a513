SELECT table_name, src AS upstream_table_name, count(src) AS export_rows
FROM (SELECT DISTINCT table_name FROM start_tables)
LEFT JOIN edge_export ON tgt = table_name AND src <> ''
GROUP BY ALL
