WITH usable AS (SELECT run_id FROM {{run_pairs}} WHERE NOT excluded)
SELECT landed_at::DATE AS landed_date,
       CASE WHEN outputs IS NULL AND declared IS NULL THEN 'NO_OUTPUTS'
            WHEN outputs IS NULL THEN 'DECLARED_ONLY'
            WHEN outputs[1] IS NULL THEN 'NO_OUTPUT_NAME'
            WHEN lower(outputs[1]) NOT IN (FROM start_tables) THEN 'OUT_OF_SCOPE'
            WHEN coalesce(list_count(inputs), 0) = 0 THEN 'NO_INPUT_NAME'
            WHEN run_id NOT IN (FROM usable) THEN 'ALL_EXCLUDED'
            ELSE 'USED' END AS outcome,
       count(DISTINCT run_id) AS runs,
       count(*) AS source_rows
FROM {{run_rows}}
GROUP BY 1, 2
