WITH books AS ({{operators/gold_dim_libro}}),
unused_authors AS (
    SELECT list_id, run_id, count(*) AS authors
    FROM ({{operators/gold_dim_autor}}) ANTI JOIN books USING (list_id, run_id, id_autor)
    GROUP BY ALL
),
unused_publishers AS (
    SELECT list_id, run_id, count(*) AS publishers
    FROM ({{operators/gold_dim_editorial}}) ANTI JOIN books USING (list_id, run_id, id_editorial)
    GROUP BY ALL
)
SELECT
    list_id, run_id, count(*) AS books,
    count(*) FILTER (NOT has_autor) AS books_without_autor,
    count(*) FILTER (NOT has_editorial) AS books_without_editorial,
    coalesce(authors, 0) AS unused_authors, coalesce(publishers, 0) AS unused_publishers
FROM books
LEFT JOIN unused_authors USING (list_id, run_id)
LEFT JOIN unused_publishers USING (list_id, run_id)
GROUP BY ALL
