SELECT job, entity,
       count(DISTINCT pipeline_name) AS members,
       count(DISTINCT pipeline_name) FILTER (fetch_id IS NOT NULL) AS documented,
       count(DISTINCT pipeline_name) FILTER (differs) AS changed,
       count(*) FILTER (differs) AS changes,
       max(fetched_at) FILTER (differs) AS last_change_at
FROM {{job_members}} LEFT JOIN {{successive_fetches}} USING (pipeline_name)
GROUP BY ALL
