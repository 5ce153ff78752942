"""Test fingerprint digests and similarity scores against pure-Python reference implementations."""

import math
from itertools import combinations

from shelfwatch.llm.fingerprints import BUCKETS, MAX_DIGEST_DISTANCE, with_fingerprints
from tests.compare import assert_same_rows, rows
from tests.llm.corpora import documents, edge_case_rows, prose, with_clashing_columns


def reference_digest(text):
    data = bytes(4) + (text or "").encode()
    counts = [0] * BUCKETS
    for pos in range(4, len(data)):
        for salt, (near, far) in enumerate(combinations(range(1, 5), 2)):
            mixed = (
                int.from_bytes([salt, data[pos - far], data[pos - near], data[pos]])
                * 0x85EBCA6B
                % 2**32
            )
            counts[(mixed ^ mixed >> 15) * 0xC2B2AE35 % 2**32 * BUCKETS >> 32] += 1
    quartiles = [sorted(counts)[BUCKETS * q // 4 - 1] for q in (1, 2, 3)]
    body = int(
        "".join(
            str(sum(count > quartile for quartile in quartiles)) for count in counts
        ),
        4,
    )
    q1_ratio, q2_ratio = (
        min(16 * quartile // max(quartiles[2], 1), 15) for quartile in quartiles[:2]
    )
    return f"{int(4 * math.log2(len(data) - 3)):02x}{q1_ratio:x}{q2_ratio:x}{body:0{BUCKETS // 2}x}"


def reference_similarity(left, right):
    header_diffs = [
        abs(int(left[field], 16) - int(right[field], 16))
        for field in (slice(2), slice(2, 3), slice(3, 4))
    ]
    body_diffs = [
        abs((int(left, 16) >> 2 * i) % 4 - (int(right, 16) >> 2 * i) % 4)
        for i in range(BUCKETS)
    ]
    distance = sum(diff if diff < 2 else 6 * diff - 5 for diff in header_diffs) + sum(
        [0, 1, 2, 6][diff] for diff in body_diffs
    )
    return 1 - min(distance, MAX_DIGEST_DISTANCE) / MAX_DIGEST_DISTANCE


def compare_fingerprints(spark, pairs):
    df = spark.createDataFrame(
        [(n, *pair) for n, pair in enumerate(pairs)],
        "n int, text string, second string",
    )
    return with_fingerprints(df, {"other": "second"}).orderBy("n").collect()


def test_digests_match_reference_on_edge_cases(spark):
    result_df = with_fingerprints(
        with_clashing_columns(documents(spark, edge_case_rows())).coalesce(1)
    )
    assert_same_rows(
        rows(result_df, "doc_id", "fingerprint"),
        [(row[0], reference_digest(row[1])) for row in edge_case_rows()],
    )


def test_similarity_matches_reference_and_is_bounded(spark):
    texts = [None, "", "a", "ab" * 5000, prose(1), prose(1), prose(2), prose(3, 900)]
    actual = compare_fingerprints(spark, combinations(texts, 2))
    assert all(
        row.near_other == reference_similarity(row.fingerprint, row.other_fingerprint)
        for row in actual
    )
    assert (
        min(row.near_other for row in actual),
        max(row.near_other for row in actual),
    ) == (0, 1)


def test_similarity_decreases_as_more_text_is_replaced(spark):
    text = prose(1, 400)[:2000]
    replacement = prose(2, 400)[:2000]
    actual = compare_fingerprints(
        spark,
        [
            (text, text[:offset] + replacement[offset:])
            for offset in (2000, 1990, 1800, 1300, 600, 0)
        ],
    )
    similarities = [row.near_other for row in actual]
    assert (
        similarities == sorted(set(similarities), reverse=True) and similarities[0] == 1
    )


def test_empty_input_returns_no_rows(spark):
    assert with_fingerprints(documents(spark, [])).collect() == []
