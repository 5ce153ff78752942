SELECT list_id, run_id, ranking, metadatos AS raw, {{condition}} AS parsed
FROM bronze_cards
