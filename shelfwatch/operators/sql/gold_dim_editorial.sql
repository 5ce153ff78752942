SELECT list_id, run_id, {{member_key}} AS id_editorial, editorial AS nombre_editorial
FROM (SELECT *, lower(editorial) AS name_key FROM silver_cards)
QUALIFY row_number() OVER (PARTITION BY list_id, run_id, name_key ORDER BY ranking) = 1
