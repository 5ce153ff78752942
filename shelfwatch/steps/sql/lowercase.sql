SELECT list_id, run_id, ranking, autor AS raw, lower(autor) AS parsed
FROM bronze_cards
