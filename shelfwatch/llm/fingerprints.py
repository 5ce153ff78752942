"""A similarity digest of quartile-encoded byte triplet counts, based on TLSH (Oliver et al., 2013).

Each byte forms six triplets with the four preceding bytes, and each triplet is hashed to one of 512 buckets.
The digest stores only the quartile of each bucket's count, plus a header: the text length on a logarithmic
scale, and the ratios of the first and second quartiles to the third, in sixteenths. A small edit moves few
buckets to another quartile, so similar texts have similar digests.
"""

from collections.abc import Mapping
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_count,
    coalesce,
    col,
    conv,
    greatest,
    lit,
    lower,
    shiftright,
    substring,
    transform,
    when,
)

from shelfwatch.llm.batches import array_from_bytes, flatten_bytes, iter_batch_slices
from shelfwatch.runtime import limit_arrow_batch_size

_BUCKET_BITS = 9
BUCKETS = 2**_BUCKET_BITS
WINDOW = 5
LENGTH_STEPS_PER_DOUBLING = 4

# Unrelated digests differ by 1.625 per bucket on average, so capping the distance at 2 per bucket loses nothing.
MAX_DIGEST_DISTANCE = 2 * BUCKETS

_HEADER_BYTES = 2
_BATCH_BYTES = 2**16
# The odd multipliers of the MurmurHash3 finaliser.
_HASH_MULTIPLIERS = (np.uint32(0x85EBCA6B), np.uint32(0xC2B2AE35))


def digest(text: Column) -> Column:
    """Return the digest of a text's UTF-8 bytes in lowercase hex. Null and empty texts get the all-zero digest."""
    return lower(F.hex(arrow_udf(_compute_digests, "binary")(coalesce(text, lit("")))))


def digest_distance(left: Column, right: Column) -> Column:
    """Return the distance between two digests, from 0 (identical) to `MAX_DIGEST_DISTANCE`. Null if either is null.

    Each bucket contributes the distance between its two quartiles, or 6 if they are the lowest and highest. Each
    header field contributes 1 for a single step, which a small edit can cause, and 6 for each additional step.
    """

    def parse_hex(value: Column, start: Column | int, n_digits: int) -> Column:
        return conv(substring(value, start, n_digits), 16, 10).cast("long")

    def score_header_field(start: int, n_digits: int) -> Column:
        steps = F.abs(
            parse_hex(left, start, n_digits) - parse_hex(right, start, n_digits)
        )
        return greatest(steps, 6 * steps - 5)

    def score_packed_buckets(pair: Column) -> Column:
        left_word, low_bit_mask = pair[0], 0x55555555
        diff_bits = left_word.bitwiseXOR(pair[1])
        low = diff_bits.bitwiseAND(low_bit_mask)
        high = shiftright(diff_bits, 1).bitwiseAND(low_bit_mask)
        both = low.bitwiseAND(high)
        # If both bits differ, the quartiles are either the two inner ones or the two outer ones.
        inner = both.bitwiseAND(left_word.bitwiseXOR(shiftright(left_word, 1)))
        return (
            bit_count(low)
            + 2 * bit_count(high)
            + 3 * bit_count(both)
            - 5 * bit_count(inner)
        )

    word_starts = lit(
        [2 * _HEADER_BYTES + 1 + offset for offset in range(0, BUCKETS // 2, 8)]
    )
    word_pairs = transform(
        word_starts,
        lambda start: array(parse_hex(left, start, 8), parse_hex(right, start, 8)),
    )
    header_distance = (
        score_header_field(1, 2) + score_header_field(3, 1) + score_header_field(4, 1)
    )
    return aggregate(
        word_pairs,
        header_distance,
        lambda total, pair: total + score_packed_buckets(pair),
        lambda total: when(total > MAX_DIGEST_DISTANCE, MAX_DIGEST_DISTANCE).otherwise(
            total
        ),
    )


def digest_similarity(left: Column, right: Column) -> Column:
    """Normalise `digest_distance` to a similarity score from 0 (nothing in common) to 1 (identical)."""
    return 1 - digest_distance(left, right) / MAX_DIGEST_DISTANCE


def with_fingerprints(
    docs: DataFrame, comparison_cols: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the `fingerprint` of each row's `text`, and compare it with other text columns in the same row.

    For each `name` and text column in `comparison_cols`, add `<name>_fingerprint` and the similarity score
    `near_<name>`. Null texts are treated as empty. Rows are processed independently, so duplicates get identical
    results. Other columns pass through, and output columns overwrite existing ones of the same name.
    """
    comparison_cols = comparison_cols or {}
    digests = {
        f"{name}_fingerprint": digest(col(column))
        for name, column in comparison_cols.items()
    }
    similarities = {
        f"near_{name}": digest_similarity(
            col("fingerprint"), col(f"{name}_fingerprint")
        )
        for name in comparison_cols
    }
    return (
        limit_arrow_batch_size(docs)
        .withColumns({"fingerprint": digest(col("text")), **digests})
        .withColumns(similarities)
    )


def _compute_digests(strings: pa.Array) -> pa.Array:
    digests = np.zeros((len(strings), _HEADER_BYTES + BUCKETS // 4), np.uint8)
    for batch_slice in iter_batch_slices(strings, _BATCH_BYTES, max_rows=256):
        data, offsets = flatten_bytes(strings[batch_slice])
        counts = _count_triplets(data, offsets)
        quartiles = np.sort(counts, axis=1)[:, BUCKETS // 4 - 1 : -1 : BUCKETS // 4]
        codes = sum((counts > quartiles[:, [i]]).astype(np.uint8) for i in range(3))
        ratios = np.minimum(
            16 * quartiles[:, :2] // np.maximum(quartiles[:, 2:], 1), 15
        )
        digests[batch_slice, 0] = LENGTH_STEPS_PER_DOUBLING * np.log2(
            np.diff(offsets) + 1
        )
        digests[batch_slice, 1] = 16 * ratios[:, 0] + ratios[:, 1]
        digests[batch_slice, _HEADER_BYTES:] = sum(
            codes[:, i::4] << (6 - 2 * i) for i in range(4)
        )
    return array_from_bytes(
        digests.ravel(), np.arange(len(strings) + 1) * digests.shape[1], pa.binary()
    )


def _count_triplets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Count each text's triplets by bucket. Texts are left-padded with zeros so their first bytes have full windows."""
    n_texts, lookback = len(offsets) - 1, WINDOW - 1
    pad_positions = np.repeat(offsets[:-1], lookback)
    padded = np.insert(data, pad_positions, 0)
    # Windows that end in padding are counted in an extra row, which is discarded.
    row_indices = np.insert(
        np.repeat(np.arange(n_texts, dtype=np.uint16), np.diff(offsets)),
        pad_positions,
        n_texts,
    )
    counts = np.zeros((n_texts + 1) * BUCKETS, np.int64)
    for start in range(lookback, len(padded), 2 * _BATCH_BYTES):
        stop = min(start + 2 * _BATCH_BYTES, len(padded))
        lagged = [
            padded[start - lag : stop - lag].astype(np.uint32) for lag in range(WINDOW)
        ]
        row_offsets = row_indices[start:stop].astype(np.uint32) << _BUCKET_BITS
        for salt, (near_lag, far_lag) in enumerate(combinations(range(1, WINDOW), 2)):
            hashes = (
                lagged[0] | lagged[near_lag] << 8 | lagged[far_lag] << 16 | salt << 24
            ) * _HASH_MULTIPLIERS[0]
            buckets = ((hashes ^ hashes >> 15) * _HASH_MULTIPLIERS[1]) >> (
                32 - _BUCKET_BITS
            )
            counts += np.bincount(row_offsets + buckets, minlength=len(counts))
    return counts.reshape(-1, BUCKETS)[:n_texts]
