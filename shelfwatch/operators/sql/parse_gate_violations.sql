SELECT * FROM (
    SELECT list_id, run_id, ranking, 'precio_final' AS field, precio_final AS raw_value, {{price_fault}} AS reason
    FROM bronze_cards
    UNION
    SELECT list_id, run_id, ranking, 'fecha_ingesta', fecha_ingesta, 'bad_date'
    FROM bronze_cards WHERE {{card_date}} IS NULL
    UNION
    SELECT list_id, run_id, ranking, 'run_id', run_id, 'bad_time'
    FROM bronze_cards WHERE NOT {{is_valid_run}}
)
WHERE reason IS NOT NULL
