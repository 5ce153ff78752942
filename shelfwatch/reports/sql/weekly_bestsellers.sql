WITH totals AS (
    SELECT
        category, date_trunc('week', fecha_ingesta)::DATE AS week_start, id_producto,
        sum(points)::BIGINT AS points, count(*) AS charts, min(ranking) AS best_ranking
    FROM {{chart_rows}}
    GROUP BY ALL
)
SELECT category, week_start, (row_number() OVER standing)::INTEGER AS place, id_producto, points, charts, best_ranking
FROM totals
WINDOW standing AS (PARTITION BY category, week_start ORDER BY points DESC, best_ranking, id_producto)
QUALIFY place <= 10
