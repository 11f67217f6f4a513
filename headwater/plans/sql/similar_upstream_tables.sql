WITH edges AS (
    SELECT *, count(*) OVER (PARTITION BY tgt) AS size FROM {{export_edges}} QUALIFY size >= 3
)
SELECT a.tgt AS table_a, b.tgt AS table_b, count(*) AS shared_upstreams,
       count(*) / (a.size + b.size - count(*)) AS similarity
FROM edges AS a JOIN edges AS b ON a.src = b.src AND a.tgt < b.tgt
GROUP BY a.tgt, b.tgt, a.size, b.size
HAVING 10 * count(*) >= 7 * (a.size + b.size - count(*))
