-- Every element of the three arrays of each distinct run.
WITH arrays(run_id, started_at, role, elements) AS (
    SELECT run_id, started_at, 'OBSERVED_OUTPUT', pipelineobservedlineageoutputs FROM run_metadata
    UNION
    SELECT run_id, started_at, 'OBSERVED_INPUT', pipelineobservedlineageinputs FROM run_metadata
    UNION
    SELECT run_id, started_at, 'DECLARED_OUTPUT', pipelinedeclaredlineageoutputs FROM run_metadata
)
SELECT run_id, started_at AT TIME ZONE 'UTC' AS started_at, role, place, raw,
       if(json_valid(raw), raw, NULL) AS parsed,
       parsed ->> '$.qualifiedName' AS table_name,
       parsed ->> '$.guid' AS guid
FROM arrays, unnest(elements) WITH ORDINALITY AS listed(raw, place)
