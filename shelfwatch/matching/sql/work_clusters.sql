WITH RECURSIVE signed AS (
    SELECT DISTINCT id_producto, [{{folded_spelling}} FOR spelling IN [titulo, autor]] AS signature FROM silver_cards
),
links AS (
    SELECT DISTINCT a.id_producto AS one, b.id_producto AS other
    FROM signed AS a JOIN signed AS b USING (signature)
    WHERE NOT list_contains(signature, '')
),
reached AS (
    SELECT id_producto, id_producto AS edition FROM signed
    UNION
    SELECT id_producto, other FROM reached JOIN links ON one = edition
)
SELECT id_producto, min(edition) AS work_id, count(*) AS editions
FROM reached
GROUP BY id_producto
