WITH RECURSIVE edges AS (SELECT nullif(tgt, '') AS tgt, nullif(src, '') AS src FROM edge_export),
report(datamart_table, intermediate_target, upstream_dependence, level) AS (
    SELECT tgt, tgt, src, 1::BIGINT FROM start_tables JOIN edges ON tgt = table_name
    UNION ALL
    SELECT datamart_table, tgt, src, level + 1
    FROM report JOIN edges ON tgt = upstream_dependence
    WHERE level < 10
)
FROM report
