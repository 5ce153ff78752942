SELECT list_id, run_id, count(*) AS violations FROM ({{operators/parse_gate_violations}}) GROUP BY ALL
