WITH pairs AS {{upstream_closure}}
SELECT there.table_name, least(there.table_name, min(there.upstream)) AS cycle_name,
       count(*) + 1 AS cycle_size
FROM pairs AS there
JOIN pairs AS back ON back.table_name = there.upstream AND back.upstream = there.table_name
GROUP BY there.table_name
