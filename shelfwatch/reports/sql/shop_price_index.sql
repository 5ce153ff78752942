WITH offers AS (
    SELECT
        store, fecha_ingesta, id_producto, min(precio_final)::BIGINT AS price,
        dense_rank() OVER (PARTITION BY store ORDER BY fecha_ingesta) AS day
    FROM {{chart_rows}}
    WHERE precio_final > 0
    GROUP BY store, fecha_ingesta, id_producto
),
ratios AS (
    SELECT a.store, a.fecha_ingesta, a.price / b.price AS ratio, a.price <= 10 * b.price AND b.price <= 10 * a.price AS ok
    FROM offers AS a
    LEFT JOIN offers AS b ON b.store = a.store AND b.id_producto = a.id_producto AND b.day = a.day - 1
),
days AS (
    SELECT
        store, fecha_ingesta, count(*) AS products, count(*) FILTER (ok) AS matched,
        count(*) FILTER (NOT ok) AS implausible, coalesce(exp(avg(ln(ratio)) FILTER (ok)), 1) AS day_factor
    FROM ratios
    GROUP BY ALL
)
SELECT *, 100 * product(day_factor) OVER (PARTITION BY store ORDER BY fecha_ingesta) AS price_index
FROM days
