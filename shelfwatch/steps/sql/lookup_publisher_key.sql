SELECT list_id, run_id, id_producto, editorial, id_editorial
FROM ({{steps/distinct_by_key}})
JOIN (SELECT *, id_libro AS id_producto FROM ({{operators/gold_dim_libro}})) USING (list_id, run_id, id_producto)
