nullif(regexp_extract(metadatos, '{{word_start}}(\p{Nd}{4}){{word_end}}', 1), '')
