"""Entity resolution and similarity matching for name variants, editions of a work, books and lists."""
