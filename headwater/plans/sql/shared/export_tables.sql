SELECT DISTINCT unnest([tgt, src]) AS table_name FROM {{export_edges}}
