WITH names AS (
    SELECT 'autor' AS kind, autor AS name, lower(autor) AS name_key, * FROM silver_cards
    UNION ALL
    SELECT 'editorial', editorial, lower(editorial), * FROM silver_cards WHERE editorial IS NOT NULL
)
SELECT
    kind, name_key, {{member_key}} AS member_id, first(name ORDER BY run_id, list_id, ranking) AS name,
    min(fecha_ingesta) AS first_seen, max(fecha_ingesta) AS last_seen
FROM names
GROUP BY kind, name_key
