-- The inventory with what each pipeline's processors request in total.
SELECT inventory.*, coalesce(cores, 0) AS cores, coalesce(memory_mb, 0) AS memory_mb
FROM {{config_flat_inventory}} AS inventory
LEFT JOIN (
    SELECT pipeline_name, sum(cores) AS cores, sum(memory_mb) AS memory_mb
    FROM {{config_processors}} GROUP BY ALL
) USING (pipeline_name)
