-- json_pretty respells unusual numbers such as 1.50, which the export keeps as they are.
SELECT project_name, pipeline_name, fetch_id,
       project_name || '/' || pipeline_name || '.json' AS path,
       array_to_string([
           CASE WHEN unicode(c) < 128 THEN c
                WHEN unicode(c) < 65536 THEN printf('\u%04x', unicode(c))
                ELSE printf('\u%04x\u%04x', 55232 + unicode(c) // 1024, 56320 + unicode(c) % 1024)
           END
           FOR c IN string_split(json_pretty(body), '')], '') AS content
FROM {{deliveries}}
WHERE crawl_id = (SELECT last(crawl_id ORDER BY started_at, crawl_id) FROM crawls)
