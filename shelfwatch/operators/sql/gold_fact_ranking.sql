SELECT list_id, run_id, id_producto AS id_libro, min(ranking) AS ranking, fecha_ingesta AS fecha_ranking
FROM silver_cards
GROUP BY ALL
