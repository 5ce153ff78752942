WITH listed AS {{chart_rows}},
charts AS (
    SELECT *, lag(fecha_ingesta) OVER (PARTITION BY list_id ORDER BY fecha_ingesta) AS previous_date
    FROM (SELECT DISTINCT list_id, fecha_ingesta FROM listed)
),
listed_before AS (
    SELECT charts.list_id, charts.fecha_ingesta, id_producto, ranking AS previous_ranking
    FROM charts JOIN listed ON listed.list_id = charts.list_id AND listed.fecha_ingesta = previous_date
),
debuts AS (SELECT list_id, id_producto, min(fecha_ingesta) AS debut FROM listed GROUP BY ALL)
SELECT
    list_id, fecha_ingesta, id_producto, previous_date, ranking, previous_ranking,
    previous_ranking - ranking AS places_gained,
    CASE
        WHEN ranking IS NULL THEN 'exit'
        WHEN places_gained > 0 THEN 'up'
        WHEN places_gained < 0 THEN 'down'
        WHEN places_gained = 0 THEN 'same'
        WHEN debut < fecha_ingesta THEN 'reentry'
        ELSE 'new'
    END AS movement
FROM (SELECT * FROM listed FULL JOIN listed_before USING (list_id, fecha_ingesta, id_producto))
JOIN charts USING (list_id, fecha_ingesta)
JOIN debuts USING (list_id, id_producto)
