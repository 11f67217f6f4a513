WITH declarations AS (
    SELECT pipeline_name, lower(name) AS table_name, count(DISTINCT run_id) AS runs
    FROM {{run_rows}}, unnest(declared) AS listed(name)
    WHERE pipeline_name IS NOT NULL AND name IS NOT NULL
    GROUP BY 1, 2
),
observations AS (
    SELECT pipeline_name, lower(table_name) AS table_name, count(DISTINCT run_id) AS runs
    FROM {{table_writes}}
    WHERE pipeline_name IN (SELECT pipeline_name FROM declarations)
    GROUP BY 1, 2
)
SELECT pipeline_name, table_name,
       coalesce(d.runs, 0) AS declared_runs,
       coalesce(o.runs, 0) AS observed_runs,
       CASE WHEN o.runs IS NULL THEN 'DECLARED_ONLY'
            WHEN d.runs IS NULL THEN 'OBSERVED_ONLY'
            ELSE 'BOTH' END AS status
FROM declarations AS d FULL JOIN observations AS o USING (pipeline_name, table_name)
