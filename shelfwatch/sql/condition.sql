nullif(regexp_extract(metadatos, '{{word_start}}(Nuevo|Usado|Como nuevo){{word_end}}', 1), '')
