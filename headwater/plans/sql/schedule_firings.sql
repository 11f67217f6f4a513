-- Tries every minute of the week against every calendar.
WITH active AS (
    FROM {{calendars}}
    WHERE (body ->> '$.live') = 'true' AND (body ->> '$.scheduleSuspended') IS DISTINCT FROM 'true'
),
limits(place, low, high) AS (VALUES (1, 0, 59), (2, 0, 23), (3, 1, 31), (4, 1, 12), (5, 0, 7)),
terms AS (
    SELECT fields, place,
           string_split(split_part(term, '/', 1), '-') AS ends,
           coalesce(try_cast(ends[1] AS BIGINT), low) AS first_value,
           coalesce(try_cast(ends[-1] AS BIGINT), high) AS last_value,
           coalesce(try_cast(split_part(term, '/', 2) AS BIGINT), 1) AS step,
           regexp_full_match(term, '\d+|(\*|\d+-\d+)(/\d+)?') AND step > 0
               AND first_value BETWEEN low AND last_value AND last_value <= high AS is_valid
    FROM (SELECT DISTINCT fields FROM active), limits,
         unnest(string_split(coalesce(fields[place], ''), ',')) AS listed(term)
),
rules AS (
    SELECT fields, list(choices ORDER BY place) AS allowed
    FROM (
        SELECT fields, place, bool_and(is_valid) AS is_valid,
               flatten(list(generate_series(first_value, least(last_value, 59), step))) AS choices
        FROM terms GROUP BY ALL
    )
    GROUP BY fields
    HAVING bool_and(is_valid)
),
zones AS MATERIALIZED (
    SELECT DISTINCT timezone FROM active WHERE timezone IN (SELECT name FROM pg_timezone_names())
),
clocks AS MATERIALIZED (
    SELECT timezone, fires_at, (fires_at AT TIME ZONE 'UTC') AT TIME ZONE timezone AS clock
    FROM zones,
         range(TIMESTAMP '2025-03-06', TIMESTAMP '2025-03-13', INTERVAL 1 MINUTE) AS week(fires_at)
)
SELECT pipeline_name, fires_at
FROM active JOIN rules USING (fields) JOIN clocks USING (timezone)
WHERE list_contains(allowed[1], minute(clock))
  AND list_contains(allowed[2], hour(clock))
  AND list_contains(allowed[4], month(clock))
  AND list_contains(allowed[3], day(clock))::INT
      + list_has_any(allowed[5], [dayofweek(clock), isodow(clock)])::INT
      >= if('*' IN (fields[3], fields[5]), 2, 1)
