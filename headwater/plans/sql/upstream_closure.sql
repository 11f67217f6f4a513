WITH RECURSIVE edges AS {{export_edges}},
closure(table_name, upstream, level) USING KEY (table_name, upstream) AS (
    SELECT tgt, src, 1::BIGINT FROM edges
    UNION ALL
    SELECT DISTINCT frontier.table_name, src, frontier.level + 1
    FROM closure AS frontier
    JOIN edges ON tgt = frontier.upstream
    ANTI JOIN recurring.closure AS known
        ON known.table_name = frontier.table_name AND known.upstream = src
)
FROM closure WHERE table_name <> upstream
