WITH RECURSIVE supplies AS MATERIALIZED (SELECT DISTINCT supplier, run_id FROM {{supplied_reads}}),
consumers AS (
    SELECT DISTINCT run_id FROM {{table_reads}}
    WHERE started_at::DATE = '2025-03-14' AND lower(split_part(table_name, '.', 1)) = 'core_raw'
),
chains(run_id, length) AS (
    SELECT run_id, 0::BIGINT FROM consumers
    UNION
    SELECT supplies.run_id, length + 1 FROM chains JOIN supplies ON supplier = chains.run_id
),
last_writes AS (
    SELECT run_id FROM {{table_writes}} WHERE started_at IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY started_at DESC, run_id DESC) = 1
)
SELECT run_id, pipeline_name, started_at, run_id IN (FROM consumers) AS direct, wave,
       (SELECT count(*) FROM last_writes WHERE last_writes.run_id = waves.run_id)
           AS tables_still_wrong
FROM (SELECT run_id, max(length) AS wave FROM chains GROUP BY run_id) AS waves
JOIN (SELECT DISTINCT run_id, pipeline_name, started_at FROM {{run_rows}}) USING (run_id)
