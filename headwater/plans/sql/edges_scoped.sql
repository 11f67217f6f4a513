FROM {{metadata_edges}} WHERE lower(table_name) IN (FROM start_tables)
