WITH seen AS (
    SELECT id_producto AS id_libro, *, min(fecha_ingesta) OVER (PARTITION BY id_producto) AS first_date
    FROM silver_cards
    QUALIFY row_number() OVER (PARTITION BY id_producto ORDER BY fecha_ingesta DESC, run_id DESC, list_id, ranking) = 1
),
matched AS (
    SELECT
        *,
        CASE
            WHEN book_master.id_libro IS NULL THEN 'inserted'
            WHEN seen.id_libro IS NOT NULL AND (last_seen IS NULL OR last_seen < fecha_ingesta) THEN 'updated'
            ELSE 'kept'
        END AS action
    FROM book_master FULL JOIN seen USING (id_libro)
)
SELECT
    id_libro,
    if(action = 'kept', titulo_libro, trim(titulo, {{white_space}})) AS titulo_libro,
    if(action = 'kept', nombre_autor, trim(autor, {{white_space}})) AS nombre_autor,
    if(action = 'kept', nombre_editorial, trim(editorial, {{white_space}})) AS nombre_editorial,
    least(first_seen, first_date) AS first_seen, greatest(last_seen, fecha_ingesta) AS last_seen, action
FROM matched
