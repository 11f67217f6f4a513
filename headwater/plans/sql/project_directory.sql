SELECT project_asset_id, project_name, git_org,
       git_org IS NOT DISTINCT FROM 'data-finance' AS in_scope,
       min(fetched_at) OVER project AS first_seen,
       max(fetched_at) OVER project AS last_seen,
       count(DISTINCT crawl_id) OVER project AS crawl_count
FROM {{listed_projects}}
WINDOW project AS (PARTITION BY project_asset_id)
QUALIFY row_number() OVER (project ORDER BY fetched_at DESC, fetch_id DESC, place DESC) = 1
