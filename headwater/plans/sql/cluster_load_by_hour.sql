WITH minutes AS (
    SELECT cluster_name, fires_at, count(*) AS starts, sum(cores) AS requested
    FROM {{schedule_firings}} JOIN {{pipeline_requests}} USING (pipeline_name)
    GROUP BY ALL
)
SELECT cluster_name, date_trunc('hour', fires_at) AS hour_start, sum(starts)::BIGINT AS firings,
       sum(requested) AS cores, max(requested) AS peak_minute_cores
FROM minutes
GROUP BY ALL
