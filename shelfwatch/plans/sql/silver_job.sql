SELECT
    list_id, run_id, ranking, id_producto, titulo, autor,
    {{publisher}} AS editorial,
    coalesce(try_cast({{year_text}} AS INTEGER), 0) AS anio,
    {{edition}} AS edicion,
    {{condition}} AS estado,
    {{binding}} AS tipo_libro,
    {{sale_price}} AS precio_final,
    {{discount}} AS porcentaje_descuento,
    coalesce({{previous_price}}, 0) AS precio_antes,
    {{card_date}} AS fecha_ingesta
FROM bronze_cards
ANTI JOIN ({{operators/parse_gate_violations}}) USING (list_id, run_id)
