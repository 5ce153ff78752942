SELECT DISTINCT list_id, run_id, if({{is_valid_run}}, {{day_folder}}, NULL) AS folder FROM page_snapshots
