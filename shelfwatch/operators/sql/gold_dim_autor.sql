SELECT list_id, run_id, {{member_key}} AS id_autor, autor AS nombre_autor
FROM (SELECT *, lower(autor) AS name_key FROM silver_cards)
QUALIFY row_number() OVER (PARTITION BY list_id, run_id, name_key ORDER BY ranking) = 1
