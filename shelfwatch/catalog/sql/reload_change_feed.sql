WITH o AS (
    SELECT * FROM silver_cards SEMI JOIN silver_reloads USING (list_id, run_id)
    QUALIFY row_number() OVER (PARTITION BY list_id, run_id, id_producto ORDER BY ranking) = 1
),
n AS (
    SELECT * FROM silver_reloads
    QUALIFY row_number() OVER (PARTITION BY list_id, run_id, id_producto ORDER BY ranking) = 1
)
SELECT
    list_id, run_id, id_producto,
    CASE WHEN o.ranking IS NULL THEN 'insert' WHEN n.ranking IS NULL THEN 'delete' ELSE 'update' END AS change,
    CASE WHEN change = 'update' THEN concat_ws(
        ',',
        if(o.ranking <> n.ranking, 'ranking', NULL),
        if(o.titulo <> n.titulo, 'titulo', NULL),
        if(o.autor <> n.autor, 'autor', NULL),
        if(o.editorial IS DISTINCT FROM n.editorial, 'editorial', NULL),
        if(o.anio <> n.anio, 'anio', NULL),
        if(o.edicion <> n.edicion, 'edicion', NULL),
        if(o.estado IS DISTINCT FROM n.estado, 'estado', NULL),
        if(o.tipo_libro <> n.tipo_libro, 'tipo_libro', NULL),
        if(o.precio_final <> n.precio_final, 'precio_final', NULL),
        if(o.porcentaje_descuento <> n.porcentaje_descuento, 'porcentaje_descuento', NULL),
        if(o.precio_antes <> n.precio_antes, 'precio_antes', NULL),
        if(o.fecha_ingesta <> n.fecha_ingesta, 'fecha_ingesta', NULL)
    ) END AS changed_columns,
    o.ranking AS old_ranking, n.ranking AS new_ranking, o.precio_final AS old_price, n.precio_final AS new_price
FROM o FULL JOIN n USING (list_id, run_id, id_producto)
WHERE changed_columns IS DISTINCT FROM ''
