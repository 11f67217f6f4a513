WITH RECURSIVE members AS (
    SELECT table_name, coalesce(cycle_name, table_name) AS group_name
    FROM {{export_tables}} LEFT JOIN {{lineage_cycles}} USING (table_name)
),
links AS (
    SELECT DISTINCT a.group_name AS reader, b.group_name AS upstream
    FROM {{export_edges}}
    JOIN members AS a ON a.table_name = tgt
    JOIN members AS b ON b.table_name = src
    WHERE a.group_name <> b.group_name
),
chains(group_name, length) AS (
    SELECT group_name, 0::BIGINT FROM members
    UNION
    SELECT reader, length + 1 FROM chains JOIN links ON upstream = group_name
)
SELECT table_name, group_name, max(length) AS wave
FROM members JOIN chains USING (group_name)
GROUP BY ALL
