coalesce(
    regexp_full_match(run_id, '[0-9]{8}_[0-9]{6}') AND run_id >= '0001'
    AND strftime(try_strptime(run_id, '%Y%m%d_%H%M%S'), '%Y%m%d_%H%M%S') = run_id,
    false
)
