"""Unicode-aware text functions."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    btrim,
    lit,
    lower,
    regexp_replace,
    regexp_substr,
    trim,
)

from shelfwatch.schemas import TEXT

# The characters with the Unicode property White_Space, in code point order.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace; Spark's `trim` removes only plain spaces."""
    return btrim(text, lit(WHITE_SPACE))


def normalize_text(text: Column | str) -> Column:
    """Trim and lower-case text, preserving accents, punctuation and internal whitespace."""
    return lower(trimmed(text))


def first_match(text: Column | str, pattern: str) -> Column:
    """Return the leftmost regex match, or null if there is none. Digits and word boundaries are Unicode-aware."""
    return regexp_substr(text, lit(f"(?U){pattern}"))


def digits(text: Column | str) -> Column:
    """Remove all characters except Unicode decimal digits."""
    return regexp_replace(text, r"(?U)\D+", "")


def _decompose(texts: pa.Array) -> pa.Array:
    return pc.utf8_normalize(texts, "NFD")


def folded(text: Column | str) -> Column:
    """Normalize text to lower-case words separated by single spaces, without accents or punctuation.

    Spark has no Unicode decomposition, so that step uses an Arrow UDF. Apply this to distinct values, not every row.
    """
    unaccented = regexp_replace(arrow_udf(_decompose, TEXT)(text), r"\p{M}+", "")
    return trim(regexp_replace(lower(unaccented), r"[^\p{L}\p{Nd}]+", " "))
