WITH terms AS (
    SELECT DISTINCT
        list_id, run_id, ranking, id_producto, metadatos,
        trim(unnest(string_split(metadatos, ',')[2:]), {{white_space}}) AS term
    FROM bronze_cards
)
SELECT term, count(*) AS cards, count(DISTINCT id_producto) AS products, min(metadatos) AS example
FROM terms
WHERE term <> '' AND NOT regexp_matches(
    term,
    '{{word_start}}(\p{Nd}{4}|edición|edicion|Nuevo|Usado|Como nuevo|Tapa Blanda|Tapa Dura|Rústica){{word_end}}'
)
GROUP BY term
