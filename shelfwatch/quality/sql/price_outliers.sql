WITH cards AS (
    SELECT
        list_id, run_id, ranking, id_producto, precio_final,
        median(precio_final::DOUBLE) FILTER (precio_final > 0) OVER (PARTITION BY id_producto) AS median_price
    FROM (SELECT DISTINCT * FROM silver_cards)
)
SELECT
    *,
    CASE
        WHEN precio_final <= 0 THEN 'not_positive'
        WHEN precio_final >= 5 * median_price THEN 'too_high'
        WHEN 5 * precio_final::BIGINT <= median_price THEN 'too_low'
    END AS kind
FROM cards
WHERE kind IS NOT NULL
