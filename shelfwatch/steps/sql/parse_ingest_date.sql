SELECT list_id, run_id, ranking, fecha_ingesta AS raw, {{card_date}} AS parsed
FROM bronze_cards
