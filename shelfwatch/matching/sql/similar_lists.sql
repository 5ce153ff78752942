WITH stock AS (
    SELECT *, count(*) OVER (PARTITION BY list_id) AS books
    FROM (SELECT DISTINCT list_id, id_producto FROM silver_cards)
)
SELECT
    a.list_id AS list_a, b.list_id AS list_b, count(*) AS shared_books,
    count(*) / (a.books + b.books - count(*)) AS similarity
FROM stock AS a
JOIN stock AS b ON a.id_producto = b.id_producto AND a.list_id < b.list_id
GROUP BY a.list_id, b.list_id, a.books, b.books
HAVING 5 * count(*) >= 2 * (a.books + b.books - count(*))
