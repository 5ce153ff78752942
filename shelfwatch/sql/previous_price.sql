try_cast(regexp_replace(precio_antes, '\P{Nd}', '', 'g') AS INTEGER)
