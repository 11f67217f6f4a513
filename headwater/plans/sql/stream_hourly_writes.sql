WITH runs AS (
    SELECT *, landed_at > started_at + INTERVAL 6 HOUR AS is_late
    FROM {{run_rows}} WHERE started_at IS NOT NULL AND outputs[1] IS NOT NULL
)
SELECT lower(split_part(outputs[1], '.', 1)) AS database_name,
       date_trunc('hour', started_at) AS hour_start,
       count(DISTINCT run_id) FILTER (NOT is_late) AS runs,
       count(DISTINCT outputs[1]) FILTER (NOT is_late) AS written_tables,
       count(DISTINCT run_id) FILTER (is_late) AS late_runs
FROM runs
GROUP BY ALL
