SELECT DISTINCT list_id, run_id, if({{is_valid_run}}, try_strptime(run_id, '%Y%m%d_%H%M%S'), NULL) AS run_time
FROM page_snapshots
