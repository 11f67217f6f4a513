"""Declared schemas of the input tables."""

SCHEMAS = {
    "run_metadata": """
        run_id bigint, pipeline_name string, started_at timestamp, landed_at timestamp,
        pipelineobservedlineageoutputs array<string>,
        pipelineobservedlineageinputs array<string>,
        pipelinedeclaredlineageoutputs array<string>""",
    "edge_export": "tgt string, src string",
    "start_tables": "table_name string",
    "crawls": "crawl_id bigint, started_at timestamp",
    "project_listings": """
        fetch_id bigint, crawl_id bigint, fetched_at timestamp, http_status int, body string""",
    "listing_pages": """
        fetch_id bigint, crawl_id bigint, project_asset_id string, environment string,
        page_number int, fetched_at timestamp, http_status int, body string""",
    "config_fetches": """
        fetch_id bigint, crawl_id bigint, project_name string, pipeline_name string,
        fetched_at timestamp, landed_at timestamp, http_status int, body string""",
    "collection_fetches": """
        fetch_id bigint, crawl_id bigint, collection_name string, fetched_at timestamp,
        http_status int, body string""",
    "job_catalog": "job string, entities array<struct<entity: string, pipelines: array<string>>>",
}
