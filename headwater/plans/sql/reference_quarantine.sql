SELECT run_id, role, (place - 1)::INT AS element_index,
       CASE WHEN raw IS NULL THEN 'NULL_ELEMENT'
            WHEN json_type(parsed) = 'OBJECT' THEN 'NO_NAME'
            ELSE 'NOT_JSON_OBJECT' END AS reason,
       raw
FROM {{dataset_references}}
WHERE table_name IS NULL
