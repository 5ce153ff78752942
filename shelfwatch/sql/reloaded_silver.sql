(
    SELECT * FROM (
        SELECT * FROM main.silver_cards ANTI JOIN silver_reloads USING (list_id, run_id)
        UNION
        SELECT * FROM silver_reloads
    )
    WHERE {{is_valid_run}}
)
