"""Detect email addresses, IP addresses, card numbers and phone numbers, and redact spans from text.

A span is a struct of `start`, `rank`, `end`, `kind` and `value`. Positions are zero-based code point offsets,
and the end is exclusive. Spans sort by start offset and then by detector order.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_prepend,
    coalesce,
    concat,
    concat_ws,
    element_at,
    forall,
    get,
    greatest,
    isnotnull,
    length,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
    reverse,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from shelfwatch.llm.expressions import Excerpt, let, prefix_scan, with_excerpts


class Detector(NamedTuple):
    """A detector for one PII type: the leftmost, non-overlapping matches of `pattern` that pass `is_valid`.

    `canonical` normalises all formats of an entity to one value. Texts without the substring `cue` are skipped.
    """

    kind: str
    pattern: str
    is_valid: Callable[[Column], Column] = isnotnull
    canonical: Callable[[Column], Column] = lower
    cue: str = ""


def _digits(value: Column) -> Column:
    return regexp_replace(value, "[^0-9]", "")


def _is_ip_address(value: Column) -> Column:
    return forall(
        split(value, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card_number(value: Column) -> Column:
    def compute_luhn_term(digit: Column, index: Column) -> Column:
        weighted = digit.cast("int") * (1 + index % 2)
        return when(weighted > 9, weighted - 9).otherwise(weighted)

    terms = transform(
        regexp_extract_all(reverse(value), lit("[0-9]"), 0), compute_luhn_term
    )
    return length(_digits(value)).between(12, 19) & (
        aggregate(terms, lit(0), lambda acc, x: acc + x) % 10 == 0
    )


def _is_phone_number(value: Column) -> Column:
    return length(_digits(value)).between(9, 15)


# The lookbehinds and possessive quantifiers do not affect what matches. They keep the search linear and
# prevent stack overflows on very long runs of letters or digits.
DETECTORS = (
    Detector(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        cue="@",
    ),
    Detector("ip", r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}", _is_ip_address),
    Detector("card", r"[0-9](?:[\x20-]?[0-9])++", _is_card_number, _digits),
    Detector(
        "phone", r"\+[0-9][\x20().0-9-]+[0-9]", _is_phone_number, _digits, cue="+"
    ),
)


def find_match_spans(text: Column, pattern: str, kind: str, rank: int) -> Column:
    """Return the span of every match. End offsets are the cumulative lengths of the matches and preceding gaps."""

    def build_span(value: Column, end: Column) -> Column:
        fields = {
            "start": end - length(value),
            "rank": lit(rank),
            "end": end,
            "kind": lit(kind),
            "value": value,
        }
        return struct(*(field.alias(name) for name, field in fields.items()))

    def locate_matches(matches: Column) -> Column:
        gaps = when(
            size(matches) > 0, F.slice(split(text, pattern), 1, size(matches))
        ).otherwise(matches)
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: length(gap) + length(match)
        )
        return zip_with(
            matches, prefix_scan(segment_lengths, lambda acc, x: acc + x), build_span
        )

    return let(regexp_extract_all(text, lit(pattern), 0), locate_matches)


def find_entity_spans(
    text: Column, detectors: Sequence[Detector] = DETECTORS
) -> Column:
    """Return the sorted spans from all detectors. Spans of different kinds may overlap."""

    def run_detector(rank: int, detector: Detector) -> Column:
        candidate_text = when(text.contains(detector.cue), text).otherwise("")
        spans = find_match_spans(candidate_text, detector.pattern, detector.kind, rank)
        return F.filter(spans, lambda span: detector.is_valid(span["value"]))

    return sort_array(
        concat(
            *(run_detector(rank, detector) for rank, detector in enumerate(detectors))
        )
    )


def covered_ends(spans: Column) -> Column:
    """Return the running maximum end offset before each of the sorted spans, and after the last."""
    return array_prepend(prefix_scan(spans["end"], greatest), 0)


def replace_spans(text: Column, spans: Column) -> Column:
    """Replace each of the sorted spans with its `replacement`, skipping spans fully covered by earlier ones."""

    def rebuild_text(max_ends: Column, get_substring: Excerpt) -> Column:
        def build_segment(span: Column, index: Column) -> Column:
            prev_end = get(max_ends, index)
            gap = get_substring(prev_end, greatest(span["start"], prev_end))
            return when(span["end"] > prev_end, concat(gap, span["replacement"]))

        return concat_ws(
            "",
            transform(spans, build_segment),
            substr(text, element_at(max_ends, -1) + 1),
        )

    replaced = with_excerpts(
        text,
        lambda get_substring: let(
            covered_ends(spans), lambda max_ends: rebuild_text(max_ends, get_substring)
        ),
    )
    return when(size(spans) > 0, replaced).otherwise(text)
