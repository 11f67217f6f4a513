WITH runs AS (SELECT pipeline_name AS name, started_at FROM {{run_rows}})
SELECT pipeline_name, fires_at,
       (SELECT min(started_at) FROM runs WHERE name = pipeline_name AND started_at > fires_at)
           AS next_run_at
FROM {{schedule_firings}} JOIN {{config_flat_inventory}} USING (pipeline_name)
WHERE (fires_at < updated_at) IS NOT TRUE
  AND NOT EXISTS (
      FROM runs
      WHERE name = pipeline_name
        AND started_at >= fires_at AND started_at < fires_at + INTERVAL 30 MINUTE)
