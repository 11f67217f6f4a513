WITH RECURSIVE writes AS {{table_writes}},
edges AS (
    SELECT DISTINCT lower(w.table_name) AS tgt, lower(r.table_name) AS src
    FROM writes AS w JOIN {{table_reads}} AS r USING (run_id)
),
needed(name) AS (
    SELECT lower(table_name) FROM start_tables UNION SELECT src FROM needed JOIN edges ON tgt = name
)
SELECT lower(table_name) AS table_name, count(DISTINCT run_id) AS write_runs,
       max(started_at) AS last_written
FROM writes
WHERE lower(table_name) NOT IN (FROM needed)
GROUP BY 1
