WITH credited AS (
    SELECT *, sum(points) OVER (PARTITION BY author, id_producto) AS book_points
    FROM (SELECT *, lower(trim(autor, {{white_space}})) AS author FROM {{chart_rows}})
    WHERE author <> ''
)
SELECT
    author, rank() OVER (ORDER BY sum(points) DESC) AS place, sum(points)::BIGINT AS points,
    count(DISTINCT id_producto) AS books, count(DISTINCT list_id) AS lists,
    count(DISTINCT fecha_ingesta) AS days_listed,
    first(id_producto ORDER BY book_points DESC, id_producto) AS top_product
FROM credited
GROUP BY author
