WITH runs AS (SELECT *, coalesce(list_count(outputs), 0) > 0 AS observed FROM {{run_rows}})
SELECT table_name, upstream_table_name,
       CASE WHEN bool_or(observed AND place = 1) THEN 'FIRST_OUTPUT'
            WHEN bool_or(observed) THEN 'OTHER_OUTPUT'
            ELSE 'DECLARED' END AS evidence
FROM runs,
     unnest(if(observed, outputs, declared)) WITH ORDINALITY AS targets(table_name, place),
     unnest(inputs) AS upstreams(upstream_table_name)
WHERE table_name <> upstream_table_name
  AND lower(split_part(upstream_table_name, '.', 1)) NOT LIKE 'finance_sandbox%'
  AND lower(split_part(upstream_table_name, '.', 1)) NOT LIKE 'finance_stg%'
GROUP BY ALL
