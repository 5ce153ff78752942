SELECT list_id, run_id, ranking, metadatos AS raw, coalesce(try_cast({{year_text}} AS INTEGER), 0) AS parsed
FROM bronze_cards
