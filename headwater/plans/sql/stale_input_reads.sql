SELECT run_id, table_name, last_written,
       (epoch_us(started_at) - epoch_us(last_written)) // 1000000 AS age_seconds
FROM {{supplied_reads}}
WHERE started_at > last_written + INTERVAL 24 HOUR
