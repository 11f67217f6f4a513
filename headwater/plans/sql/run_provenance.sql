WITH RECURSIVE supplies AS {{supplied_reads}},
trace(start_table, run_id, level) AS (
    SELECT table_name, last(run_id ORDER BY started_at, run_id), 0::BIGINT
    FROM {{table_writes}}
    WHERE started_at IS NOT NULL AND table_name IN (FROM start_tables)
    GROUP BY table_name
    UNION
    SELECT start_table, supplier, level + 1 FROM trace JOIN supplies USING (run_id) WHERE level < 10
)
SELECT start_table, run_id, min(level) AS level, pipeline_name, started_at
FROM trace JOIN {{run_rows}} USING (run_id)
GROUP BY ALL
