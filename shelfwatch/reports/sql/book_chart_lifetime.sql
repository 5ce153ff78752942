SELECT
    id_producto, trim(first(titulo ORDER BY fecha_ingesta DESC, list_id), {{white_space}}) AS titulo,
    min(fecha_ingesta) AS first_date, max(fecha_ingesta) AS last_date,
    count(DISTINCT fecha_ingesta) AS days_listed, count(DISTINCT list_id) AS lists,
    min(ranking) AS best_ranking, first(fecha_ingesta ORDER BY ranking, fecha_ingesta) AS peak_date,
    avg(ranking) AS mean_ranking, count(*) FILTER (ranking = 1) AS number_ones
FROM {{chart_rows}}
GROUP BY id_producto
