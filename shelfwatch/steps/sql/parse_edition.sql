SELECT list_id, run_id, ranking, metadatos AS raw, {{edition}} AS parsed
FROM bronze_cards
