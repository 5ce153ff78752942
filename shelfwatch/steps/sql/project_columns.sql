SELECT list_id, run_id, ranking, id_producto, titulo, autor FROM bronze_cards
