SELECT list_id, run_id, ranking, metadatos AS raw, {{binding}} AS parsed
FROM bronze_cards
