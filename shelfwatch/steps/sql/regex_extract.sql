SELECT list_id, run_id, ranking, metadatos AS raw, {{year_text}} AS parsed
FROM bronze_cards
