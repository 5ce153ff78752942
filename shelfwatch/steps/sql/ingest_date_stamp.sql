SELECT list_id, run_id, strftime(run_time, '%Y-%m-%d') AS fecha_ingesta FROM ({{steps/parse_run_timestamp}})
