coalesce(
    trim(
        list_filter(
            string_split(metadatos, ','),
            lambda segment: regexp_matches(segment, '{{word_start}}(edición|edicion){{word_end}}')
        )[1],
        {{white_space}}
    ),
    'n/a'
)
