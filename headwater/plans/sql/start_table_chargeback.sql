WITH costs AS (
    SELECT pipeline_name,
           runs * coalesce(list_sum([
               if(json_type(cores) IN ('BIGINT', 'UBIGINT', 'DOUBLE'), try_cast(cores AS DOUBLE), 0)
               FOR cores IN json_extract(body, '$.processorsList[*].podContext.requestCores')]), 0)
               AS cost
    FROM {{current_documents}} AS documents
    JOIN (SELECT pipeline_name, count(DISTINCT run_id) AS runs FROM run_metadata GROUP BY ALL)
        USING (pipeline_name)
),
feeds AS (
    SELECT DISTINCT pipeline_name, start_table
    FROM {{table_writes}} AS writes JOIN {{start_scope}} AS scope USING (table_name)
),
shares AS (
    SELECT start_table, cost / count(*) OVER (PARTITION BY pipeline_name) AS share
    FROM costs LEFT JOIN feeds USING (pipeline_name)
)
SELECT start_table, count(*) AS pipelines, sum(share) AS core_runs FROM shares GROUP BY start_table
