"""Similarity self-joins using the Jaccard index (intersection size divided by union size)."""

from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    arrow_udf,
    ceil,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import checkpoint_to_storage, repartition_evenly
from shelfwatch.schemas import LONG, schema

SETS_PER_TILE = 500

# A pair collides in at least one LSH band with probability 99.3% at similarity 0.8, but only 0.9% at 0.4.
LOWEST_TEXT_THRESHOLD = Fraction(4, 5)
BANDS = 34
HASHES_PER_BAND = 9

_SKETCH = schema(buckets=ArrayType(LONG), trigrams=ArrayType(LONG))
_FREQUENCY_SLOTS = 2**18


def similar_sets(set_tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Return exactly the set pairs `a` < `b` that meet the threshold, with `shared` and `similarity` columns.

    `set_tokens` has one row per `owner` and `token`; sets are never collected. Similar sets must share
    one of their rarer tokens, so only those are used as join keys (prefix filtering). A token found in
    nearly every set generates no candidates, but still counts toward the similarity.
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    frequencies = set_tokens.groupBy("token").agg(count("*").alias("frequency"))
    tokens = checkpoint_to_storage(
        set_tokens.join(prepare_for_skew_join(frequencies), "token")
    )

    rare_tokens = tokens.join(
        prepare_for_skew_join(_compute_frequency_cutoffs(tokens, threshold)), "owner"
    ).filter("frequency BETWEEN 2 AND cutoff")
    postings = checkpoint_to_storage(
        rare_tokens.select(
            "token", struct("owner", "size", "cutoff", "common").alias("set")
        )
    )
    shared_postings = postings.join(
        prepare_for_skew_join(postings.groupBy("token").count().filter("count > 1")),
        "token",
    )
    token_matches = _generate_candidates(
        shared_postings.withColumn("tiles", ceil(col("count") / SETS_PER_TILE))
    )
    a, b = col("a"), col("b")
    passes_size_filter = denominator * least(a.size, b.size) >= numerator * greatest(
        a.size, b.size
    )
    prefix_overlaps = (
        token_matches.filter(passes_size_filter)
        .groupBy("a", "b")
        .agg(count("*").alias("met"))
    )

    # Shared tokens up to the lower cutoff are already counted; only that set's common tokens can add to the overlap.
    max_overlap = col("met") + when(a.cutoff <= b.cutoff, a.common).otherwise(b.common)
    candidates = prefix_overlaps.filter(
        (numerator + denominator) * max_overlap >= numerator * (a.size + b.size)
    ).select(a.owner.alias("a"), b.owner.alias("b"), (a.size + b.size).alias("sizes"))
    overlap = col("shared")
    total_size = col("sizes")
    return (
        candidates.join(tokens.select(col("owner").alias("a"), "token"), "a")
        .join(
            tokens.select(col("owner").alias("b"), "token"), ["b", "token"], "left_semi"
        )
        .groupBy("a", "b", "sizes")
        .agg(count("*").alias("shared"))
        .filter((numerator + denominator) * overlap >= numerator * total_size)
        .select(
            "a", "b", "shared", (overlap / (total_size - overlap)).alias("similarity")
        )
    )


def _compute_frequency_cutoffs(tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Find each set's lowest frequency `cutoff` at which its `common` tokens alone cannot meet the threshold."""
    histogram = tokens.groupBy("owner", "frequency").agg(count("*").alias("tokens"))
    owner_window = Window.partitionBy("owner")
    size = F.sum("tokens").over(owner_window)
    common_count = size - F.sum("tokens").over(owner_window.orderBy("frequency"))
    return (
        histogram.withColumns({"size": size, "common": common_count})
        .filter(
            col("common") * threshold.denominator < col("size") * threshold.numerator
        )
        .groupBy("owner", "size")
        .agg(F.min("frequency").alias("cutoff"), F.max("common").alias("common"))
    )


def _generate_candidates(postings: DataFrame) -> DataFrame:
    """Pair sets that share a rare token, using a self-join that salts each token into `tiles` buckets."""
    left = postings.select(
        "token", pmod(xxhash64("set"), "tiles").alias("tile"), col("set").alias("a")
    )
    all_salts = explode(sequence(lit(0), col("tiles") - 1))
    right = postings.select("token", all_salts.alias("tile"), col("set").alias("b"))
    return left.join(right, ["token", "tile"]).filter("a.owner < b.owner")


def find_similar_texts(texts: DataFrame, threshold: Fraction) -> DataFrame:
    """Find pairs `a` < `b` of distinct `text` values whose trigram similarity meets a threshold of 0.8 or more.

    Candidate pairs must share both a MinHash LSH band and one of their rarest trigrams. Banding misses under 1%
    of matching pairs. The trigram prefix filter misses none, and prunes texts that only share a long phrase.
    The returned `similarity` is exact.
    """
    if threshold < LOWEST_TEXT_THRESHOLD:
        raise ValueError(
            f"The bands would miss many pairs below {LOWEST_TEXT_THRESHOLD}; use similar_sets instead."
        )
    numerator = threshold.numerator
    denominator = threshold.denominator
    texts_with_ids = repartition_evenly(texts).withColumn(
        "id", monotonically_increasing_id()
    )
    texts_with_ids = checkpoint_to_storage(texts_with_ids.filter(length("text") >= 3))
    frequencies = _trigram_frequencies(texts_with_ids)
    sketch = arrow_udf(
        lambda batch: _compute_sketches(batch, frequencies.value), _SKETCH
    )("text").alias("sketch")
    sketches = checkpoint_to_storage(
        texts_with_ids.select("id", "text", sketch).select("id", "text", "sketch.*")
    )

    buckets = sketches.select("id", explode("buckets").alias("bucket"))
    size = F.size("trigrams")
    prefix_trigrams = posexplode(
        F.slice(
            "trigrams",
            1,
            (size * (denominator - numerator) / denominator).cast("int") + 1,
        )
    )
    postings = (
        buckets.join(
            prepare_for_skew_join(
                buckets.groupBy("bucket").count().filter("count > 1")
            ),
            "bucket",
        )
        .join(sketches, "id")
        .select(
            "id",
            "bucket",
            "count",
            size.alias("size"),
            prefix_trigrams.alias("rank", "trigram"),
        )
        .select(
            xxhash64("bucket", "trigram").alias("token"),
            expr("struct(id AS owner, size, size - rank AS rest)").alias("set"),
            ceil(sqrt(col("count") / SETS_PER_TILE)).alias("tiles"),
        )
    )
    # Positional filter: from the rarest shared trigram onward, both texts need enough trigrams to meet the threshold.
    passes_position_filter = (numerator + denominator) * least(
        "a.rest", "b.rest"
    ) >= numerator * (col("a.size") + col("b.size"))
    candidates = (
        _generate_candidates(postings)
        .filter(passes_position_filter)
        .select("a.owner", "b.owner")
        .toDF("id_a", "id_b")
        .distinct()
    )

    trigram_sets = sketches.select("id", "text", "trigrams")
    overlap = col("shared")
    union_size = F.size("set_a") + F.size("set_b") - col("shared")
    return (
        candidates.join(trigram_sets.toDF("id_a", "a", "set_a"), "id_a")
        .join(trigram_sets.toDF("id_b", "b", "set_b"), "id_b")
        .withColumn("shared", F.size(array_intersect("set_a", "set_b")).cast("long"))
        .filter(overlap * denominator >= union_size * numerator)
        .select(
            least("a", "b").alias("a"),
            greatest("a", "b").alias("b"),
            (overlap / union_size).alias("similarity"),
        )
    )


def _trigram_frequencies(texts: DataFrame) -> Broadcast:
    """Broadcast trigram document frequencies by hash slot. The table has a fixed size and is only used for sorting."""

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(_FREQUENCY_SLOTS, np.int64)
        for batch in batches:
            np.add.at(counts, _trigram_sets(batch["text"])[1] % _FREQUENCY_SLOTS, 1)
        yield pa.record_batch(
            {"slot": np.flatnonzero(counts), "seen": counts[counts > 0]}
        )

    slot_counts = (
        texts.select("text")
        .mapInArrow(count_trigrams, "slot long, seen long")
        .groupBy("slot")
        .sum("seen")
        .toArrow()
    )
    return texts.sparkSession.sparkContext.broadcast(
        np.bincount(*map(np.asarray, slot_counts.columns), _FREQUENCY_SLOTS)
    )


def _trigram_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices and collision-free hashes of each text's distinct trigrams, sorted by row and hash."""
    strings = texts.to_pylist()
    lengths = np.array([len(text) for text in strings], np.int64)
    code_points = np.frombuffer("".join(strings).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )

    # Three 21-bit code points fit in one 64-bit word. A text with n code points has n - 2 trigrams.
    row_indices = np.repeat(np.arange(len(strings)), lengths - 2)
    starts = np.arange(len(row_indices)) + 2 * row_indices
    hashes = _mix(
        code_points[starts] << 42
        | code_points[starts + 1] << 21
        | code_points[starts + 2]
    )
    hashes = hashes[np.lexsort((hashes, row_indices))]
    is_first = (hashes != np.roll(hashes, 1)) | (np.diff(row_indices, prepend=-1) > 0)
    return row_indices[is_first], hashes[is_first]


def _compute_sketches(texts: pa.Array, frequencies: np.ndarray) -> pa.Array:
    """Return each text's MinHash band keys and its trigrams sorted by ascending frequency."""
    row_indices, hashes = _trigram_sets(texts)
    offsets = np.searchsorted(row_indices, np.arange(len(texts)))

    multipliers = _mix(np.arange(1, BANDS * HASHES_PER_BAND + 1, dtype=np.uint64)) | 1
    band_keys = np.zeros((BANDS, len(texts)), np.uint64)
    for band, band_multipliers in enumerate(
        multipliers.reshape(BANDS, HASHES_PER_BAND)
    ):
        for multiplier in band_multipliers:
            band_keys[band] = _mix(
                band_keys[band] ^ np.minimum.reduceat(hashes * multiplier, offsets)
            )
    buckets = pa.ListArray.from_arrays(
        np.arange(len(texts) + 1) * BANDS, band_keys.T.ravel().view(np.int64)
    )

    sorted_hashes = hashes[
        np.lexsort((frequencies[hashes % _FREQUENCY_SLOTS], row_indices))
    ]
    trigrams = pa.ListArray.from_arrays(
        np.append(offsets, len(row_indices)), sorted_hashes.view(np.int64)
    )
    return pa.StructArray.from_arrays([buckets, trigrams], _SKETCH.names)


def _mix(words: np.ndarray) -> np.ndarray:
    """Hash 64-bit words with the SplitMix64 finaliser."""
    words = (words ^ words >> 30) * 0xBF58476D1CE4E5B9
    words = (words ^ words >> 27) * 0x94D049BB133111EB
    return words ^ words >> 31
