-- Each table that a run only reads, with the last run that wrote it strictly earlier.
WITH writes AS {{table_writes}}
SELECT r.run_id, r.table_name, r.started_at, w.run_id AS supplier, w.started_at AS last_written
FROM (FROM {{table_reads}} AS all_reads ANTI JOIN writes USING (run_id, table_name)) AS r
JOIN writes AS w ON w.table_name = r.table_name AND w.started_at < r.started_at
QUALIFY row_number() OVER (
    PARTITION BY r.run_id, r.table_name ORDER BY w.started_at DESC, w.run_id DESC) = 1
