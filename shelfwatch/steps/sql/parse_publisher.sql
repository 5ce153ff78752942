SELECT list_id, run_id, ranking, metadatos AS raw, {{publisher}} AS parsed
FROM bronze_cards
