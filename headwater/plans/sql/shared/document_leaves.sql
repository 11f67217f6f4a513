SELECT fetch_id, path, kind,
       CASE kind WHEN 'string' THEN node ->> '$'
                 WHEN 'number' THEN rtrim(rtrim(node::VARCHAR::DECIMAL(38, 12)::VARCHAR, '0'), '.')
                 ELSE node::VARCHAR END AS leaf
FROM {{document_values}}
WHERE kind NOT IN ('object', 'array') OR node::VARCHAR IN ('{}', '[]')
