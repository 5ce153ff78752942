coalesce(
    nullif(
        regexp_extract(metadatos, '{{word_start}}(Tapa Blanda|Tapa Dura|Rústica con Solapas|Rústica){{word_end}}', 1),
        ''
    ),
    'n/a'
)
