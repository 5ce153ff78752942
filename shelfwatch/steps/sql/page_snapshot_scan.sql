SELECT list_id, run_id, attempt, fetched_at, url, status, html FROM page_snapshots
