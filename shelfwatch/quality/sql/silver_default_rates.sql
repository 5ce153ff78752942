WITH flags AS (
    SELECT
        list_id, run_id, fecha_ingesta,
        unnest([
            'editorial', 'estado', 'edicion', 'tipo_libro',
            'anio', 'porcentaje_descuento', 'precio_antes'
        ]) AS field,
        unnest([
            editorial IS NULL, estado IS NULL, edicion = 'n/a', tipo_libro = 'n/a',
            anio = 0, porcentaje_descuento = 0, precio_antes = 0
        ]) AS is_default
    FROM (SELECT DISTINCT * FROM silver_cards)
)
SELECT
    fecha_ingesta, field, count(*) AS cards, count(*) FILTER (is_default) AS defaulted,
    count(*) FILTER (is_default) / count(*) AS default_share,
    count(DISTINCT (list_id, run_id)) - count(DISTINCT (list_id, run_id)) FILTER (NOT is_default) AS blank_snapshots
FROM flags
GROUP BY ALL
