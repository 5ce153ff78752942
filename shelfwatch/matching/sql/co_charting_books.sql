WITH listed AS (SELECT *, count(*) OVER (PARTITION BY id_producto) AS charts FROM {{chart_rows}})
SELECT
    a.id_producto,
    (row_number() OVER (PARTITION BY a.id_producto ORDER BY count(*) DESC, b.id_producto))::INTEGER AS place,
    b.id_producto AS partner_id, count(*) AS shared_charts, count(*) / (a.charts + b.charts - count(*)) AS overlap
FROM listed AS a
JOIN listed AS b ON a.list_id = b.list_id AND a.fecha_ingesta = b.fecha_ingesta AND a.id_producto <> b.id_producto
GROUP BY a.id_producto, b.id_producto, a.charts, b.charts
QUALIFY place <= 5
