SELECT DISTINCT fecha_ingesta AS raw, {{card_date}} AS parsed FROM bronze_cards
