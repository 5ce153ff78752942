SELECT DISTINCT list_id, run_id, attempt, status
FROM page_snapshots
WHERE status IS NULL OR status NOT BETWEEN 200 AND 299
