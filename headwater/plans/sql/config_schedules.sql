SELECT pipeline_name,
       body ->> '$.executionContext.executionBase' AS execution_base,
       body ->> '$.executionContext.concurrencyPolicy' AS concurrency_policy,
       if(len([f FOR f IN fields IF f <> '']) = 5, array_to_string(fields, ' '), NULL) AS cron,
       timezone,
       ('true' IN (body ->> '$.scheduleSuspended', scheduler ->> '$.scheduleSuspended')) IS TRUE
           AS suspended
FROM {{calendars}}
