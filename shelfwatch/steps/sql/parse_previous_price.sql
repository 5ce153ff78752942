SELECT list_id, run_id, ranking, precio_antes AS raw, coalesce({{previous_price}}, 0) AS parsed
FROM bronze_cards
