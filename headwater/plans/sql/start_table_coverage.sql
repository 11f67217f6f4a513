WITH written AS (SELECT outputs[1] AS name FROM {{run_rows}} WHERE name IS NOT NULL),
entries AS (SELECT table_name, count(*) AS times_listed FROM start_tables GROUP BY ALL),
degrees AS (SELECT table_name, count(*) AS degree FROM {{metadata_edges}} GROUP BY ALL)
SELECT table_name, times_listed,
       CASE WHEN lower(table_name) <> table_name THEN 'NOT_LOWER_CASE'
            WHEN table_name NOT IN (SELECT lower(name) FROM written) THEN 'NEVER_WRITTEN'
            WHEN table_name NOT IN (FROM written) THEN 'CASE_MISMATCH'
            WHEN degree IS NULL THEN 'NO_EDGES'
            ELSE 'COVERED' END AS status,
       if(lower(table_name) = table_name, coalesce(degree, 0), 0) AS upstreams
FROM entries LEFT JOIN degrees USING (table_name)
