-- Each usable fetch with its sorted leaves, which are equal exactly for equal JSON values.
FROM {{usable_fetches}}
JOIN (
    SELECT fetch_id, to_json(list([path, kind, leaf] ORDER BY path))::VARCHAR AS content
    FROM {{document_leaves}} GROUP BY fetch_id
) USING (fetch_id)
