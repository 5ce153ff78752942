WITH listed AS {{chart_rows}},
moves AS (
    SELECT
        later.category, later.porcentaje_descuento::BIGINT - earlier.porcentaje_descuento AS step,
        earlier.ranking - later.ranking AS gain
    FROM listed AS earlier
    JOIN listed AS later
        ON later.list_id = earlier.list_id AND later.id_producto = earlier.id_producto
        AND later.fecha_ingesta = earlier.fecha_ingesta + 1
)
SELECT
    category,
    CASE
        WHEN step >= 20 THEN 'much_deeper'
        WHEN step BETWEEN 1 AND 19 THEN 'deeper'
        WHEN step = 0 THEN 'unchanged'
        WHEN step BETWEEN -19 AND -1 THEN 'smaller'
        ELSE 'much_smaller'
    END AS band,
    count(*) AS moves, count(*) FILTER (gain > 0) AS climbed, avg(gain) AS mean_gain, stddev_samp(gain) AS gain_stddev
FROM moves
GROUP BY ALL
