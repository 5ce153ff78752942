SELECT list_id, run_id, ranking, precio_antes AS raw, {{previous_price}} AS parsed
FROM bronze_cards
