WITH RECURSIVE edges AS {{export_edges}},
walk(start_table, last_table, level) AS (
    SELECT DISTINCT table_name, table_name, 0::BIGINT FROM start_tables
    UNION ALL
    SELECT start_table, src, level + 1 FROM walk JOIN edges ON tgt = last_table WHERE level < 10
)
SELECT start_table, level,
       count(*) AS walks,
       count(DISTINCT last_table) AS reached_tables,
       count(DISTINCT last_table) FILTER (level = first_level) AS new_tables
FROM (SELECT *, min(level) OVER (PARTITION BY start_table, last_table) AS first_level FROM walk)
WHERE level > 0
GROUP BY ALL
