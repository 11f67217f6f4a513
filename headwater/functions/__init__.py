"""Column expressions for dataset names, JSON, timestamps, cron schedules and resource requests."""
