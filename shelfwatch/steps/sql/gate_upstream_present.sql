SELECT stage, list_id, run_id FROM ({{plans/upstream_reconciliation}}) WHERE finding = 'missing_input'
