CASE
    WHEN regexp_full_match(fecha_ingesta, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND fecha_ingesta >= '0001'
    THEN try_cast(fecha_ingesta AS DATE)
END
