SELECT list_id, run_id, ranking, precio_final AS raw, {{sale_price}} AS parsed, {{price_fault}} AS reason
FROM bronze_cards
