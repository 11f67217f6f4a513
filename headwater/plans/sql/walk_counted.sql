WITH RECURSIVE edges AS {{metadata_edges}},
walk(start_table, via, upstream, level) AS (
    SELECT table_name, table_name, upstream_table_name, 1::BIGINT
    FROM start_tables JOIN edges USING (table_name)
    UNION ALL
    SELECT start_table, table_name, upstream_table_name, level + 1
    FROM walk JOIN edges ON table_name = upstream
    WHERE level < 10
)
SELECT *, count(*) AS walks FROM walk GROUP BY ALL
