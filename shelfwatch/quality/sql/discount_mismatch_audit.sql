SELECT DISTINCT
    list_id, run_id, ranking, id_producto, precio_final, precio_antes, porcentaje_descuento,
    CASE WHEN precio_antes > 0 THEN 100 * (precio_antes::BIGINT - precio_final) / precio_antes END AS implied_pct,
    CASE
        WHEN precio_antes <= 0 THEN if(porcentaje_descuento <> 0, 'no_previous_price', NULL)
        WHEN precio_final >= precio_antes THEN 'price_not_lower'
        WHEN porcentaje_descuento = 0 THEN 'discount_missing'
        WHEN 100 * (precio_antes::HUGEINT - precio_final) NOT BETWEEN
            (porcentaje_descuento::HUGEINT - 1) * precio_antes AND (porcentaje_descuento::HUGEINT + 1) * precio_antes
            THEN 'discount_differs'
    END AS problem
FROM silver_cards
WHERE problem IS NOT NULL
