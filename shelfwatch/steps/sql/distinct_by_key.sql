SELECT list_id, run_id, id_producto, ranking, titulo, autor, editorial
FROM silver_cards
QUALIFY row_number() OVER (PARTITION BY list_id, run_id, id_producto ORDER BY ranking) = 1
