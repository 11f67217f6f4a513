WITH RECURSIVE edges AS {{export_edges}},
walk(table_name, upstream_table_name, last_table, length) AS (
    SELECT tgt, src, tgt, 0::BIGINT FROM edges
    UNION
    SELECT table_name, upstream_table_name, src, length + 1
    FROM walk JOIN edges ON tgt = last_table
    WHERE length < 10 AND NOT (tgt = table_name AND src = upstream_table_name)
)
SELECT table_name, upstream_table_name, min(length) AS other_length
FROM walk
WHERE last_table = upstream_table_name
GROUP BY ALL
