SELECT DISTINCT * FROM bronze_cards
WHERE {{is_valid_run}}
QUALIFY run_id[1:8] = max(run_id[1:8]) OVER ()
