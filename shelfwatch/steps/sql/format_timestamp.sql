SELECT DISTINCT list_id, run_id, attempt, strftime(fetched_at, '%Y%m%d_%H%M%S') AS manual_run_id FROM page_snapshots
