SELECT
    grouping(shop, binding, state)::INTEGER AS level,
    coalesce(shop, '*') AS store, coalesce(binding, '*') AS tipo_libro, coalesce(state, '*') AS estado,
    count(*) AS cards, min(precio_final) AS min_price, max(precio_final) AS max_price,
    avg(precio_final) AS mean_price, median(precio_final::DOUBLE) AS median_price,
    avg(porcentaje_descuento) AS mean_discount
FROM (SELECT *, store AS shop, tipo_libro AS binding, coalesce(estado, 'n/a') AS state FROM {{chart_rows}})
WHERE precio_final > 0
GROUP BY CUBE (shop, binding, state)
HAVING count(*) > 0
