SELECT pipeline_name, body,
       json_extract(body, '$.executionContext.schedulerInfo') AS scheduler,
       scheduler ->> '$.timezone' AS timezone,
       json_extract_string(scheduler, [
           '$.calendar.minute', '$.calendar.hour', '$.calendar.dayOfMonth', '$.calendar.month',
           '$.calendar.dayOfWeek']) AS fields
FROM {{current_documents}}
