"""Column expressions for tokenising text and processing large arrays. All of them run in the JVM."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    greatest,
    lit,
    log2,
    lower,
    regexp_extract_all,
    sequence,
    shiftright,
    size,
    substring,
    transform,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
TERM_CHARACTER = r"[\p{L}\p{M}\p{N}]"
TERM_PATTERN = f"{TERM_CHARACTER}+"

# Returns the substring between two zero-based code point offsets. The end is exclusive.
Excerpt = Callable[[Column, Column], Column]

_CHUNK_BITS = 8


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once for all its uses in `body`. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]


def words(text: Column) -> Column:
    """Split text on ASCII whitespace."""
    return regexp_extract_all(text, lit(WORD_PATTERN), 0)


def distinct_terms(text: Column) -> Column:
    """Return the distinct lowercased alphanumeric tokens."""
    raw_terms = array_distinct(regexp_extract_all(text, lit(TERM_PATTERN), 0))
    return array_distinct(transform(raw_terms, lambda term: lower(term)))


def shingles(tokens: Column, length: int) -> Column:
    """Return space-joined n-grams of `length` tokens. Shorter input yields one shingle, and empty input yields none."""

    def build_shingles(bound_tokens: Column) -> Column:
        start_tokens = F.slice(
            bound_tokens, 1, greatest(size(bound_tokens) - length + 1, lit(1))
        )
        return transform(
            start_tokens,
            lambda first, i: concat_ws(
                " ", first, *(get(bound_tokens, i + j) for j in range(1, length))
            ),
        )

    return let(tokens, build_shingles)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan in O(log n) passes. Appending to an array would take O(n**2) steps."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc,
            lambda value, i: when(i < stride, value).otherwise(
                combine(get(acc, i - stride), value)
            ),
        )

    def scan(bound_values: Column) -> Column:
        return aggregate(
            sequence(lit(0), log2(size(bound_values) + 1).cast("int")),
            bound_values,
            scan_step,
        )

    return let(values, scan)


def with_excerpts(text: Column, body: Callable[[Excerpt], Column]) -> Column:
    """Call `body` with a function that extracts substrings of `text` in time proportional to their length.

    Spark's substring scans the UTF-8 bytes from the start, so the text is first split into fixed-length chunks.
    """

    def apply_body(chunks: Column) -> Column:
        def get_substring(start: Column, end: Column) -> Column:
            chunk_indices = sequence(
                shiftright(start, _CHUNK_BITS), shiftright(end, _CHUNK_BITS)
            )
            joined_chunks = concat_ws(
                "", transform(chunk_indices, lambda i: get(chunks, i))
            )
            return substring(joined_chunks, start % 2**_CHUNK_BITS + 1, end - start)

        return body(get_substring)

    return let(
        regexp_extract_all(text, lit(f"(?s).{{1,{2**_CHUNK_BITS}}}"), 0), apply_body
    )


def lookup_sorted(entries: Column, key: Column) -> Column:
    """Look up `key` in a sorted array of `key`/`value` structs by binary search. A map lookup is a linear scan."""

    def binary_search(search_key: Column) -> Column:
        def advance(index: Column, level: Column) -> Column:
            next_index = index + F.pow(2, level).cast("int")
            return when(
                get(entries, next_index)["key"] <= search_key, next_index
            ).otherwise(index)

        def get_matching_value(index: Column) -> Column:
            return when(
                get(entries, index)["key"] == search_key, get(entries, index)["value"]
            )

        return aggregate(
            sequence(log2(size(entries)).cast("int"), lit(0)),
            lit(0),
            advance,
            get_matching_value,
        )

    return let(key, binary_search)
