trim(nullif(split_part(metadatos, ',', 1), ''), {{white_space}})
