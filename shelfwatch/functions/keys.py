"""Surrogate keys of the author and publisher dimensions."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, nullif, xxhash64

# Surrogate key of the unknown member, used for missing names. Spark hashes null to the seed itself.
NULL_MEMBER_KEY = 42


def member_key(name_key: Column) -> Column:
    """Return a lower-cased name's surrogate key: XXH64 of its UTF-8 bytes with seed 42, or null for null input.

    The key depends only on the name, so it needs no lookup or sequence, is stable across runs,
    and can be computed by any other engine that reads the lake.
    """
    return nullif(xxhash64(name_key), lit(NULL_MEMBER_KEY))
