WITH edges AS {{export_edges}},
degrees AS (
    SELECT table_name,
           (SELECT count(*) FROM edges WHERE tgt = table_name) AS upstreams,
           (SELECT count(*) FROM edges WHERE src = table_name) AS readers
    FROM {{export_tables}}
)
SELECT *,
       CASE WHEN upstreams = 0 THEN 'SOURCE'
            WHEN readers = 0 THEN 'END_PRODUCT'
            ELSE 'INTERMEDIATE' END AS role,
       rank() OVER (ORDER BY readers DESC) AS reader_rank
FROM degrees
