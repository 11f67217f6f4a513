WITH RECURSIVE edges AS {{edges_scoped}},
report(datamart_table, intermediate_target, upstream_dependence, level) AS (
    SELECT table_name, table_name, upstream_table_name, 1::BIGINT
    FROM start_tables JOIN edges USING (table_name)
    UNION ALL
    SELECT datamart_table, table_name, upstream_table_name, level + 1
    FROM report JOIN edges ON table_name = upstream_dependence
    WHERE level < 10
)
FROM report
