WITH daily AS (
    SELECT *, [lower(trim(part, {{white_space}})) FOR part IN [titulo, autor, editorial]] AS state
    FROM silver_cards
    QUALIFY row_number() OVER (PARTITION BY id_producto, fecha_ingesta ORDER BY run_id DESC, list_id, ranking) = 1
),
starts AS (
    SELECT * FROM daily
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY id_producto ORDER BY fecha_ingesta)
)
SELECT
    id_producto, (row_number() OVER history)::INTEGER AS version, titulo, autor, editorial,
    fecha_ingesta AS valid_from, lead(fecha_ingesta) OVER history AS valid_to
FROM starts
WINDOW history AS (PARTITION BY id_producto ORDER BY fecha_ingesta)
