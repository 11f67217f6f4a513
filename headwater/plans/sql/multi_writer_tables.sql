WITH counts AS (
    SELECT table_name, pipeline_name, count(*) AS own_runs
    FROM {{table_writes}} WHERE pipeline_name IS NOT NULL GROUP BY ALL
)
SELECT table_name, count(*) AS writers, sum(own_runs)::BIGINT AS runs,
       first(pipeline_name ORDER BY own_runs DESC, pipeline_name) AS main_writer,
       max(own_runs) AS main_runs
FROM counts
GROUP BY table_name
HAVING writers > 1
