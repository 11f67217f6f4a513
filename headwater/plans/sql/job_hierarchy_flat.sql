WITH listed AS {{job_mentions}}
SELECT job, entity, pipeline_name, count(*) AS mentions,
       (SELECT count(DISTINCT job) FROM listed WHERE pipeline_name = own.pipeline_name) AS job_count
FROM listed AS own
GROUP BY job, entity, pipeline_name
