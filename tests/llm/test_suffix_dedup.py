"""Test substring deduplication against a brute-force sliding window reference, and test the merge sort steps."""

import random
import re
from hashlib import sha256

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwatch.llm import suffix_runs
from shelfwatch.llm.anchors import SLOT_BITS, WindowLayout
from shelfwatch.llm.corpus import read_corpus
from shelfwatch.llm.queries import repeated_passages
from shelfwatch.llm.suffix_dedup import remove_duplicate_substrings
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns


def reference_repeats(records, length):
    """Yield each row's id, size, removed ranges and remaining bytes."""
    texts = sorted(
        ((row[0] is None, row[0] or 0), (row[1] or "").encode()) for row in records
    )
    first_seen = {}
    for rank, data in texts:
        is_removed = bytearray(len(data))
        for pos in range(len(data) - length + 1):
            if first_seen.setdefault(data[pos : pos + length], rank) < rank:
                is_removed[pos : pos + length] = b"x" * length
        remaining = bytes(byte for byte, flag in zip(data, is_removed) if not flag)
        yield None if rank[0] else rank[1], len(data), [
            run.span() for run in re.finditer(b"x+", is_removed)
        ], remaining


def assert_removes_repeats(docs, records, length=50, **options):
    actual = remove_duplicate_substrings(docs, length, **options).collect()
    assert_same_rows(
        [(*row[:2], [*map(tuple, row.removed)], row.kept) for row in actual],
        reference_repeats(records, length),
    )


def make_overlapping_texts(seed, alphabet, length):
    """Generate rows whose texts are substrings of one source, each about `length` bytes long, separated by noise."""
    rng = random.Random(seed)
    source = (
        "".join(rng.choices(alphabet, k=30 * length))
        + alphabet[0] * 3 * length
        + alphabet[:2] * 2 * length
    )

    def sample_passage():
        start = rng.randrange(len(source))
        noise = "".join(rng.choices(alphabet, k=rng.randint(0, 2)))
        return source[start : start + length + rng.randint(-3, 9)] + noise

    return [
        (
            rng.randrange(-50, 400),
            "".join(sample_passage() for _ in range(rng.randint(0, 6))),
        )
        for _ in range(300)
    ]


def test_query_matches_brute_force_reference(spark, small_dir):
    reference = reference_repeats(rows(read_corpus(spark, small_dir)), 50)
    expected = [
        (n, size, size - len(remaining), len(removed), sha256(remaining).hexdigest())
        for n, size, removed, remaining in reference
    ]
    assert_same_rows(repeated_passages(spark, small_dir).collect(), expected)


@pytest.mark.parametrize(
    ("alphabet", "length"),
    [("ab", 50), ("\x00a é", 50), ("abc ", 13), ("abcd", 4), ("a b", 128)],
)
def test_deduplicates_substrings_near_minimum_length(spark, alphabet, length):
    records = make_overlapping_texts(length, alphabet, length)
    assert_removes_repeats(documents(spark, records), records, length)


def test_multi_level_merge_of_short_runs_matches_reference(spark):
    records = make_overlapping_texts(1, "ab cd", 50)
    assert_removes_repeats(
        documents(spark, records).repartition(20), records, run_bytes=3000, fan_out=3
    )


def test_handles_edge_cases_long_duplicate_and_frequent_substring(spark):
    overlapping_rows = [
        (100 + n, prose(n, 12) + prose(7, 30) * (n % 3 == 0) + prose(-n, 12))
        for n in range(300)
    ]
    records = edge_case_rows() + overlapping_rows + [(50, "x" + prose(3, 30_000))]
    assert_removes_repeats(with_clashing_columns(documents(spark, records)), records)


@pytest.mark.parametrize("length", [4, 13, 50])
def test_deduplicates_periodic_substrings_of_every_period(spark, length):
    rng = random.Random(length)
    patterns = [
        "".join(rng.choices("abcdefgh -", k=period)) for period in range(1, length + 10)
    ]

    def sample_periodic_substring():
        start = rng.randrange(length)
        size = length + rng.choice([-1, 0, 2, 7 * length])
        return (rng.choice(patterns) * 9 * length)[start : start + size]

    records = [
        (n, "|".join(sample_periodic_substring() for _ in range(2)))
        for n in range(3 * length)
    ]
    assert_removes_repeats(documents(spark, records), records, length)


def test_long_single_byte_run_yields_one_anchored_string():
    layout, dashes = WindowLayout(50), b"-" * 100_000
    (block,) = layout.blocks(
        [pa.record_batch({"doc": [1], "variant": [0], "bytes": [dashes]})]
    )
    _, origins = layout.anchored_strings(block, np.zeros(2**SLOT_BITS, np.uint8))
    assert origins[["position", "echo", "after"]].tolist() == [
        (0, len(dashes) - 50, 50)
    ]


def test_equal_strings_are_balanced_across_merge_lanes():
    bounds = suffix_runs._compute_lane_bounds(
        np.ones((50_000, 8), np.uint8), np.array([0, 40_000, 50_000]), leaves=2
    )
    assert np.diff(bounds, axis=0).sum(axis=1).max() < 500


def test_frequent_ngram_does_not_skew_buckets():
    rng, layout = random.Random(2), WindowLayout(50)
    texts = [
        b" common gram".join(bytes(rng.choices(b"abcdef", k=38)) for _ in range(2))
        for _ in range(500)
    ]
    (block,) = layout.blocks(
        [pa.record_batch({"doc": range(500), "variant": [0] * 500, "bytes": texts})]
    )

    def get_max_bucket_size(frequency_level):
        strings, origins = layout.anchored_strings(
            block, np.full(2**SLOT_BITS, frequency_level, np.uint8)
        )
        return np.unique(layout.gram_hashes(strings, origins, 1), return_counts=True)[
            1
        ].max()

    assert (get_max_bucket_size(0), get_max_bucket_size(1)) == (500, 1)


@settings(deadline=None, max_examples=60, database=None)
@given(
    st.lists(st.integers(1, 400), min_size=1, max_size=11),
    st.integers(1, 30),
    st.integers(0, 99),
)
def test_merging_encoded_runs_matches_full_sort(sizes, width, seed):
    def get_valid_mask(origins):
        return np.ones((len(origins), width), bool)

    strings = np.random.default_rng(seed).choice(
        np.uint8([0, 7, 255]), (sum(sizes), width), p=[0.9, 0.05, 0.05]
    )
    origins = np.zeros(len(strings), suffix_runs.ORIGIN_DTYPE)
    origins["position"] = np.arange(len(strings))
    parts = np.split(origins["position"], np.cumsum(sizes)[:-1])
    runs = [
        suffix_runs.build_sorted_run(strings[part], origins[part]) for part in parts
    ]
    blobs = [suffix_runs.encode_run(run, get_valid_mask(run.origins)) for run in runs]
    merged = suffix_runs.merge(*suffix_runs.decode_runs(blobs, get_valid_mask))
    expected = suffix_runs.build_sorted_run(strings, origins)
    assert list(map(bytes, merged.strings)) == sorted(map(bytes, strings))
    assert (merged.lcps == expected.lcps).all() and (
        strings[merged.origins["position"]] == merged.strings
    ).all()
    assert sorted(merged.origins["position"]) == list(range(len(strings)))


def test_handles_empty_input_and_texts_shorter_than_window(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []
    assert_removes_repeats(
        documents(spark, [(1, "short"), (2, "short")]), [(1, "short"), (2, "short")]
    )
