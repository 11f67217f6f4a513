-- Every value below the root of every usable document.
WITH RECURSIVE tree(fetch_id, crawl_id, path, shape_path, node) AS (
    SELECT fetch_id, crawl_id, '', '', body::JSON FROM {{usable_fetches}}
    UNION ALL
    SELECT fetch_id, crawl_id,
           tree.path || if(json_type(node) = 'ARRAY', '[' || child.key || ']', '.' || child.key),
           shape_path || if(json_type(node) = 'ARRAY', '[]', '.' || child.key),
           coalesce(child.value, 'null')
    FROM tree, json_each(if(json_type(node) IN ('OBJECT', 'ARRAY'), node, '[]')) AS child
)
SELECT fetch_id, crawl_id, path[2:] AS path, shape_path[2:] AS shape_path, node,
       CASE WHEN json_type(node) IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            WHEN json_type(node) = 'VARCHAR' THEN 'string'
            ELSE lower(json_type(node)) END AS kind
FROM tree
WHERE tree.path <> ''
