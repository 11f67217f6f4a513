WITH RECURSIVE sightings AS (
    SELECT DISTINCT table_name, nullif(guid, '') AS guid
    FROM {{dataset_references}} WHERE table_name IS NOT NULL
),
links(one, other) AS (
    SELECT a.table_name, b.table_name FROM sightings AS a JOIN sightings AS b USING (guid)
    UNION
    SELECT a.table_name, b.table_name
    FROM sightings AS a JOIN sightings AS b ON lower(a.table_name) = lower(b.table_name)
),
linked(table_name, spelling) AS (
    FROM links UNION SELECT table_name, other FROM linked JOIN links ON one = spelling
)
SELECT table_name, min(spelling) AS group_name, count(*) AS spellings
FROM linked
GROUP BY table_name
HAVING spellings > 1
