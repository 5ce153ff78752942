SELECT
    list_id, run_id, id_libro, fecha_ranking, ranking, titulo_libro,
    id_autor, nombre_autor, id_editorial, nombre_editorial
FROM ({{operators/gold_fact_ranking}})
JOIN ({{operators/gold_dim_libro}}) USING (list_id, run_id, id_libro)
LEFT JOIN ({{operators/gold_dim_autor}}) USING (list_id, run_id, id_autor)
LEFT JOIN ({{operators/gold_dim_editorial}}) USING (list_id, run_id, id_editorial)
WHERE {{is_valid_run}}
