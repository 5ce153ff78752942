SELECT list_id, run_id, ranking, autor
FROM silver_cards
QUALIFY row_number() OVER (PARTITION BY list_id, run_id, lower(autor) ORDER BY ranking) = 1
