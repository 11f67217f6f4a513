SELECT crawl_id, shape_path AS path, kind AS json_type,
       count(DISTINCT fetch_id) AS fetches, count(*) AS occurrences
FROM {{document_values}}
GROUP BY 1, 2, 3
