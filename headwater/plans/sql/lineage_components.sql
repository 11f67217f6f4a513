WITH RECURSIVE links AS (FROM {{export_edges}} UNION SELECT src, tgt FROM {{export_edges}}),
labels(table_name, component_name) USING KEY (table_name) AS (
    SELECT DISTINCT tgt, tgt FROM links
    UNION ALL
    SELECT src, min(frontier.component_name)
    FROM labels AS frontier
    JOIN links ON tgt = frontier.table_name
    JOIN recurring.labels AS known ON known.table_name = src
    WHERE frontier.component_name < known.component_name
    GROUP BY src
)
SELECT table_name, component_name,
       count(*) OVER component AS component_size,
       count(entry) OVER component AS start_count
FROM labels LEFT JOIN (SELECT DISTINCT table_name AS entry FROM start_tables) ON entry = table_name
WINDOW component AS (PARTITION BY component_name)
