-- Every row of run metadata with its references reduced to names, null where there is none.
SELECT run_id, pipeline_name,
       started_at AT TIME ZONE 'UTC' AS started_at,
       landed_at AT TIME ZONE 'UTC' AS landed_at,
       [if(json_valid(e), e ->> '$.qualifiedName', NULL)
        FOR e IN pipelineobservedlineageoutputs] AS outputs,
       [if(json_valid(e), e ->> '$.qualifiedName', NULL)
        FOR e IN pipelineobservedlineageinputs] AS inputs,
       [if(json_valid(e), e ->> '$.qualifiedName', NULL)
        FOR e IN pipelinedeclaredlineageoutputs] AS declared
FROM run_metadata
