SELECT time_bucket(INTERVAL 5 MINUTE, fetched_at AT TIME ZONE 'UTC') - to_minutes(earlier)
           AS window_start,
       count(DISTINCT fetch_id) AS calls,
       count(DISTINCT fetch_id) FILTER (http_status IS NULL OR http_status >= 400) AS failed,
       failed / calls AS failure_rate
FROM config_fetches, unnest([0, 5, 10]) AS shifts(earlier)
GROUP BY 1
