WITH usable AS {{usable_fetches}}
SELECT DISTINCT fetch_id, crawl_id, pipeline_name, http_status,
       CASE WHEN http_status IS NULL THEN 'NO_RESPONSE'
            WHEN http_status >= 400 THEN 'HTTP_ERROR'
            WHEN if(json_valid(body), json_type(body), '') <> 'OBJECT' THEN 'NOT_JSON_OBJECT'
            WHEN (body ->> '$.pipelineName') IS NULL THEN 'NO_NAME'
            ELSE 'WRONG_NAME' END AS reason,
       body,
       EXISTS (FROM usable WHERE crawl_id = f.crawl_id AND pipeline_name = f.pipeline_name)
           AS recovered
FROM config_fetches AS f
WHERE fetch_id NOT IN (SELECT fetch_id FROM usable)
