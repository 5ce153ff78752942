SELECT list_id, run_id, ranking, precio_antes AS raw, regexp_replace(precio_antes, '\P{Nd}', '', 'g') AS parsed
FROM bronze_cards
