SELECT list_id, run_id, ranking, porcentaje_descuento, metadatos, {{discount}} AS discount, {{binding}} AS binding
FROM bronze_cards
