SELECT list_id, run_id, id_producto, fecha_ingesta, min(ranking) AS ranking FROM silver_cards GROUP BY ALL
