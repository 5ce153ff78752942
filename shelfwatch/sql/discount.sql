coalesce(try_cast(regexp_extract(porcentaje_descuento, '^\p{Nd}+') AS INTEGER), 0)
