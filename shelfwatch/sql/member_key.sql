(hash(name_key) >> 1)::BIGINT
