WITH totals AS (
    SELECT
        today, id_producto,
        sum(if(today - fecha_ingesta < 7, points, 0))::BIGINT AS recent_points,
        sum(if(today - fecha_ingesta >= 7, points, 0))::BIGINT AS earlier_points,
        recent_points - earlier_points AS gain
    FROM (SELECT DISTINCT fecha_ingesta AS today FROM silver_cards)
    JOIN {{chart_rows}} ON fecha_ingesta BETWEEN today - 13 AND today
    GROUP BY today, id_producto
)
SELECT
    today AS fecha_ingesta, (row_number() OVER (PARTITION BY today ORDER BY gain DESC, id_producto))::INTEGER AS place,
    id_producto, recent_points, earlier_points, gain
FROM totals
WHERE gain > 0
QUALIFY place <= 20
