SELECT (3 - bit_count(grouping(environment, cluster_name, project_name)))::INT AS depth,
       environment, cluster_name, project_name,
       count(*) AS configs,
       coalesce(sum(processor_count), 0)::BIGINT AS processors,
       coalesce(sum(cores), 0) AS cores,
       coalesce(sum(memory_mb), 0) AS memory_mb
FROM {{pipeline_requests}}
GROUP BY ROLLUP (environment, cluster_name, project_name)
