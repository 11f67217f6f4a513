WITH pairs(target, source, side) AS (
    SELECT outputs[1], unnest(inputs), 'METADATA_ONLY' FROM {{run_rows}}
    UNION
    SELECT tgt, src, 'EXPORT_ONLY' FROM edge_export
)
SELECT trim(lower(target), ' ') AS table_name,
       trim(lower(source), ' ') AS upstream_table_name,
       if(min(side) = max(side), min(side), 'BOTH') AS found_in
FROM pairs
WHERE table_name <> '' AND upstream_table_name NOT IN ('', table_name)
  AND split_part(upstream_table_name, '.', 1) NOT LIKE 'finance_sandbox%'
  AND split_part(upstream_table_name, '.', 1) NOT LIKE 'finance_stg%'
GROUP BY 1, 2
