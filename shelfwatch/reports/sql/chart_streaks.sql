WITH numbered AS (
    SELECT *, dense_rank() OVER (PARTITION BY list_id ORDER BY fecha_ingesta DESC) AS age FROM {{chart_rows}}
),
stays AS (
    SELECT *, age + row_number() OVER (PARTITION BY list_id, id_producto ORDER BY fecha_ingesta) AS stay FROM numbered
)
SELECT
    list_id, id_producto, min(fecha_ingesta) AS start_date, max(fecha_ingesta) AS end_date, count(*) AS charts,
    min(ranking) AS best_ranking, min(age) = 1 AS ongoing
FROM stays
GROUP BY list_id, id_producto, stay
