SELECT
    list_id, id_producto, fecha_ingesta, lag(fecha_ingesta) OVER history AS previous_date,
    lag(precio_final) OVER history AS old_price, precio_final AS new_price,
    100 * (new_price::BIGINT - old_price) / old_price AS change_pct,
    min(precio_final) OVER (
        PARTITION BY list_id, id_producto ORDER BY fecha_ingesta
        RANGE BETWEEN INTERVAL 30 DAYS PRECEDING AND INTERVAL 1 DAY PRECEDING
    ) AS low_30d,
    coalesce(new_price < low_30d, false) AS is_new_low
FROM {{chart_rows}}
WHERE precio_final > 0
WINDOW history AS (PARTITION BY list_id, id_producto ORDER BY fecha_ingesta)
QUALIFY new_price <> old_price
