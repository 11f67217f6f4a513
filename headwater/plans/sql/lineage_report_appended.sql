WITH RECURSIVE edges AS (
    SELECT DISTINCT table_name, upstream_table_name FROM {{run_pairs}}
    WHERE NOT excluded AND lower(table_name) IN (FROM start_tables)
      AND landed_at < TIMESTAMP '2025-03-10'
),
early(datamart_table, intermediate_target, upstream_dependence, level) AS (
    SELECT table_name, table_name, upstream_table_name, 1::BIGINT
    FROM start_tables JOIN edges USING (table_name)
    UNION ALL
    SELECT datamart_table, table_name, upstream_table_name, level + 1
    FROM early JOIN edges ON table_name = upstream_dependence
    WHERE level < 10
)
SELECT *, count(*) AS copies FROM (FROM early UNION ALL FROM {{lineage_report}}) GROUP BY ALL
