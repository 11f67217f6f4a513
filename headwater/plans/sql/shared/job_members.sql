SELECT DISTINCT * FROM {{job_mentions}} WHERE entity IS NOT NULL AND pipeline_name IS NOT NULL
