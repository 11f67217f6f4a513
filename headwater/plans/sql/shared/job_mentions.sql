SELECT job, branch.entity AS entity,
       unnest(if(len(branch.pipelines) > 0, branch.pipelines, [NULL])) AS pipeline_name
FROM (SELECT job, unnest(if(len(entities) > 0, entities, [NULL])) AS branch FROM job_catalog)
