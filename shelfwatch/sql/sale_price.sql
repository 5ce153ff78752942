try_cast(regexp_replace(precio_final, '\P{Nd}', '', 'g') AS INTEGER)
