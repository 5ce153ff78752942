WITH offers AS (
    SELECT id_producto, fecha_ingesta, store, min(precio_final) AS price
    FROM {{chart_rows}} SEMI JOIN ranking_lists USING (list_id)
    WHERE precio_final > 0
    GROUP BY ALL
)
SELECT
    id_producto, fecha_ingesta, count(*) AS stores, first(store ORDER BY price, store) AS cheapest_store,
    min(price) AS low_price, max(price) AS high_price, 100 * (high_price::BIGINT - low_price) / low_price AS gap_pct
FROM offers
GROUP BY id_producto, fecha_ingesta
HAVING count(*) > 1
