SELECT list_id, run_id, ranking, autor, {{member_key}} AS id_autor
FROM (SELECT *, lower(autor) AS name_key FROM silver_cards)
