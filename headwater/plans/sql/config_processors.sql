WITH processors AS (
    SELECT pipeline_name, place, processor,
           lower(processor ->> '$.podContext.requestMemory') AS memory
    FROM {{current_documents}},
         unnest(json_extract(body, '$.processorsList[*]'))
         WITH ORDINALITY AS listed(processor, place)
)
SELECT pipeline_name, (place - 1)::INT AS element_index,
       processor ->> '$.processorName' AS processor_name,
       processor ->> '$.processorType' AS processor_type,
       processor ->> '$.artifactUrl' AS artifact_url,
       try_cast(processor ->> '$.order' AS BIGINT) AS run_order,
       processor ->> '$.runtimeConfiguration.executionEngine' AS execution_engine,
       try_cast(processor ->> '$.podContext.requestCores' AS DOUBLE) AS cores,
       CASE WHEN regexp_full_match(memory, '\d+(\.\d+)?[mg]i?')
            THEN rtrim(memory, 'mgi')::DOUBLE * if(contains(memory, 'g'), 1024, 1) END AS memory_mb
FROM processors
