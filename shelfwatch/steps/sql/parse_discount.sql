SELECT list_id, run_id, ranking, porcentaje_descuento AS raw, {{discount}} AS parsed
FROM bronze_cards
