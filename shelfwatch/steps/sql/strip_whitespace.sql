SELECT list_id, run_id, ranking, titulo AS raw, trim(titulo, {{white_space}}) AS parsed
FROM bronze_cards
