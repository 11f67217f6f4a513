WITH RECURSIVE shares AS (
    SELECT tgt, src, 1 / count(*) OVER (PARTITION BY tgt) AS share FROM {{export_edges}}
),
scores(iteration, table_name, score) AS (
    SELECT 0, table_name, 1 / count(*) OVER () FROM {{export_tables}}
    UNION ALL
    SELECT iteration + 1, table_name,
           0.15 / count(*) OVER () + 0.85 * (
               coalesce(received, 0)
               + sum(if(table_name IN (SELECT tgt FROM shares), 0, score)) OVER ()
                 / count(*) OVER ())
    FROM scores
    LEFT JOIN (
        SELECT src, sum(score * share) AS received
        FROM scores JOIN shares ON tgt = table_name GROUP BY src
    ) ON src = table_name
    WHERE iteration < 20
)
SELECT table_name, score FROM scores WHERE iteration = 20
