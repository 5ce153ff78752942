"""Column functions: text normalization, run ids, field parsers and surrogate keys."""
