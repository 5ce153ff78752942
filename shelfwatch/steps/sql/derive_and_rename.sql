SELECT list_id, run_id, ranking, id_producto AS id_libro, trim(titulo, {{white_space}}) AS titulo_libro
FROM silver_cards
