"""Parsers that convert a card's raw strings to typed Silver fields.

Metadata usually has the format `publisher, year, edition, binding, condition`, but segments can be
missing or reordered, so each field is matched independently. Matching is case-sensitive and uses
the leftmost match. A number parses only if it consists of ASCII digits and fits in 32 bits.
"""

import re

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, nullif, substring_index

from shelfwatch.functions.text import digits, first_match, trimmed

# The shops' metadata vocabulary. Each term must precede any term that is a prefix of it.
EDITION_WORDS = ("edición", "edicion")
CONDITIONS = ("Nuevo", "Usado", "Como nuevo")
BINDINGS = ("Tapa Blanda", "Tapa Dura", "Rústica con Solapas", "Rústica")
YEAR = r"\d{4}"
NOT_AVAILABLE = "n/a"


def _whole_word_pattern(*terms: str) -> str:
    # Unicode word boundary checks are slow, so a lookahead limits them to positions where a term can start.
    first_chars = "".join(
        r"\d" if term == YEAR else re.escape(term[0]) for term in terms
    )
    return rf"(?=[{first_chars}])\b(?:{'|'.join(terms)})\b"


def _int_or_zero(text: Column) -> Column:
    return coalesce(text.try_cast("int"), lit(0))


def fill_not_available(text: Column) -> Column:
    """Replace null with 'n/a', Silver's placeholder for a missing value."""
    return coalesce(text, lit(NOT_AVAILABLE))


def publisher(metadata: Column) -> Column:
    """Return the first segment, trimmed; null if there is nothing before the first comma."""
    return trimmed(nullif(substring_index(metadata, ",", 1), lit("")))


def year_text(metadata: Column) -> Column:
    """Return the first four-digit token, even inside a publisher's name, or null."""
    return first_match(metadata, _whole_word_pattern(YEAR))


def year(metadata: Column) -> Column:
    """Return the publication year, or 0."""
    return _int_or_zero(year_text(metadata))


def edition(metadata: Column) -> Column:
    """Return the first segment containing an edition keyword, trimmed, or 'n/a'."""
    segment = first_match(
        metadata, rf"(?<![^,])[^,]*?{_whole_word_pattern(*EDITION_WORDS)}[^,]*"
    )
    return fill_not_available(trimmed(segment))


def condition(metadata: Column) -> Column:
    """Return the first condition term, or null."""
    return first_match(metadata, _whole_word_pattern(*CONDITIONS))


def binding(metadata: Column) -> Column:
    """Return the first binding term, or 'n/a'."""
    return fill_not_available(first_match(metadata, _whole_word_pattern(*BINDINGS)))


def is_recognised(segment: Column) -> Column:
    """Return whether a metadata segment contains a year or an edition, condition or binding term."""
    return segment.rlike(
        "(?U)" + _whole_word_pattern(YEAR, *EDITION_WORDS, *CONDITIONS, *BINDINGS)
    )


def sale_price(text: Column) -> Column:
    """Parse whole pesos by stripping non-digits, so '$ 15.990' is 15990. Return null if parsing fails."""
    return digits(text).try_cast("int")


def previous_price(text: Column) -> Column:
    """Parse a price like `sale_price`, but return 0 if it is missing or invalid."""
    return _int_or_zero(digits(text))


def discount(text: Column) -> Column:
    """Parse the leading digits as a percentage, defaulting to 0: '45% dcto' is 45 and '-45%' is 0."""
    return _int_or_zero(first_match(text, r"\A\d+"))
