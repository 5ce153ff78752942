CASE
    WHEN NOT regexp_matches(precio_final, '\p{Nd}') THEN 'no_digits'
    WHEN regexp_matches(precio_final, '[^\P{Nd}0-9]') THEN 'non_ascii_digit'
    WHEN {{sale_price}} IS NULL THEN 'too_large'
END
