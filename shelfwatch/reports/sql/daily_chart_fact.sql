SELECT
    list_id, fecha_ingesta, id_producto, run_id, ranking,
    (row_number() OVER (PARTITION BY list_id, fecha_ingesta ORDER BY ranking))::INTEGER AS position,
    runs_that_day, store, category, estado, tipo_libro, precio_final, porcentaje_descuento, precio_antes
FROM {{chart_rows}}
JOIN (SELECT list_id, fecha_ingesta, count(DISTINCT run_id) AS runs_that_day FROM silver_cards GROUP BY ALL)
    USING (list_id, fecha_ingesta)
