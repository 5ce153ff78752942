SELECT
    b.list_id, b.run_id, b.id_producto AS id_libro, trim(b.titulo, {{white_space}}) AS titulo_libro,
    a.id_autor, e.id_editorial, a.id_autor IS NOT NULL AS has_autor, e.id_editorial IS NOT NULL AS has_editorial
FROM ({{steps/distinct_by_key}}) AS b
LEFT JOIN ({{operators/gold_dim_autor}}) AS a
    ON a.list_id = b.list_id AND a.run_id = b.run_id
    AND lower(a.nombre_autor) = lower(trim(b.autor, {{white_space}}))
LEFT JOIN ({{operators/gold_dim_editorial}}) AS e
    ON e.list_id = b.list_id AND e.run_id = b.run_id
    AND lower(e.nombre_editorial) = lower(trim(b.editorial, {{white_space}}))
