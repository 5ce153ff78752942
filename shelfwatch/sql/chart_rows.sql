(
    SELECT
        cards.*,
        coalesce(lists.store, 'unknown') AS store,
        coalesce(lists.category, 'unknown') AS category,
        CASE WHEN ranking BETWEEN 1 AND 100 THEN 101 - ranking ELSE 0 END AS points
    FROM (
        SELECT * FROM silver_cards
        QUALIFY run_id = max(run_id) OVER (PARTITION BY list_id, fecha_ingesta)
    ) AS cards
    LEFT JOIN ranking_lists AS lists USING (list_id)
    QUALIFY row_number() OVER (PARTITION BY list_id, fecha_ingesta, id_producto ORDER BY ranking) = 1
)
