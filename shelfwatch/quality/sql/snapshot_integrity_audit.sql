WITH cards AS (
    SELECT
        *,
        count(DISTINCT (titulo, autor, editorial)) OVER (PARTITION BY list_id, run_id, id_producto) AS descriptions
    FROM silver_cards
)
SELECT
    list_id, run_id, count(*) AS stored_rows, count(DISTINCT ranking) AS cards,
    count(DISTINCT id_producto) AS products,
    greatest(max(ranking), 0) - count(DISTINCT ranking) FILTER (ranking > 0) AS missing_ranks,
    count(DISTINCT id_producto) FILTER (descriptions > 1) AS conflicting_products,
    count(DISTINCT ranking) FILTER (strftime(fecha_ingesta, '%Y%m%d') <> run_id[1:8]) AS off_date_cards
FROM cards
GROUP BY ALL
