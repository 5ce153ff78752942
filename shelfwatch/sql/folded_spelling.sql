trim(regexp_replace(lower(strip_accents(spelling)), '[^\pL\p{Nd}]+', ' ', 'g'))
