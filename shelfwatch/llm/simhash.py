"""Near-duplicate detection with SimHash (Charikar, 2002) and a meet-in-the-middle neighbour search.

Two fingerprints are within Hamming distance r if and only if their Hamming balls of radius r/2 intersect.
Each distinct fingerprint is exploded into the variants in its ball, and fingerprints sharing a variant are
linked. Fingerprints are deduplicated first, so the ball size bounds the rows per variant for any corpus.
"""

from collections.abc import Iterator
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnull,
    least,
    length,
    lit,
    lower,
    octet_length,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from shelfwatch.llm.batches import histograms, owners, iter_batch_slices
from shelfwatch.llm.corpus import deduplicate_by_row_key, row_key, text_or_empty, texts
from shelfwatch.llm.expressions import shingles, words
from shelfwatch.operators.components import find_component_roots
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import (
    repartition_evenly,
    limit_arrow_batch_size,
    materialize_to_parquet,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_HASHES_PER_BATCH = 2**17


def compute_simhashes(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Return each row's `key` and `fingerprint`, made of the bits set in over half of its shingles' XXH64 hashes.

    Only A to Z are lower-cased, and repeated shingles count once per occurrence. A text with no words hashes to 0.
    """
    text = text_or_empty()
    is_ascii = length(text) == octet_length(text)
    lower_text = when(is_ascii, lower(text)).otherwise(
        translate(text, ascii_uppercase, ascii_lowercase)
    )
    hashes = transform(
        shingles(words(lower_text), shingle_words), lambda shingle: xxhash64(shingle)
    )
    hashed_df = limit_arrow_batch_size(texts(docs)).select(
        row_key().alias("key"), hashes.alias("hashes")
    )
    return hashed_df.mapInArrow(
        _majority_vote_bits,
        hashed_df.select("key", lit(0).cast("long").alias("fingerprint")).schema,
    )


def build_fingerprint_edges(
    fingerprints: DataFrame, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return (`child`, `parent`) edges with the same connected components as all pairs within `max_distance`.

    Fingerprints sharing a variant are linked only to the one nearest that variant, the hub. If the variant is midway
    between two near-duplicate fingerprints, its hub is within `max_distance` of both, so connectivity is preserved.
    """
    radius = (max_distance + 1) // 2
    flip_masks = [
        sum(1 << bit for bit in bits)
        for count in range(radius + 1)
        for bits in combinations(range(64), count)
    ]
    fingerprint = col("fingerprint")
    variant = col("variant")
    hub = col("hub")
    variants = (
        repartition_evenly(fingerprints.select("fingerprint").distinct())
        .select(
            fingerprint,
            explode(lit(np.array(flip_masks, np.uint64).view(np.int64))).alias("flip"),
        )
        .select(fingerprint.bitwiseXOR(col("flip")).alias("variant"), "flip")
    )
    variant_window = Window.partitionBy("variant").orderBy(bit_count("flip"), "flip")
    candidate_edges = variants.select(
        variant.bitwiseXOR(col("flip")).alias("fingerprint"),
        variant.bitwiseXOR(
            first("flip").over(variant_window.rowsBetween(Window.unboundedPreceding, 0))
        ).alias("hub"),
    )
    edges = candidate_edges.filter(
        bit_count(fingerprint.bitwiseXOR(hub)).between(1, max_distance)
    )
    return edges.select(
        greatest(fingerprint, hub).alias("child"),
        least(fingerprint, hub).alias("parent"),
    ).distinct()


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Null and empty texts have fingerprint 0 and are linked like any other. Duplicate rows are preserved.
    `component_id` is null only if every id in the component is null. Other columns are ignored.
    """
    members = _assign_components(docs, shingle_words, max_distance)
    component_ids = members.groupBy("root").agg(
        F.min("key.doc_id").alias("component_id")
    )
    return members.join(prepare_for_skew_join(component_ids), "root").select(
        "key.doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, with all its columns, choosing the smallest id (nulls last)."""
    min_key = F.min(struct(isnull("key.doc_id"), "key"))["key"]
    canonical_keys = (
        _assign_components(docs, shingle_words, max_distance)
        .groupBy("root")
        .agg(min_key.alias("key"))
    )
    return (
        deduplicate_by_row_key(docs)
        .join(canonical_keys, "key", "left_semi")
        .select("row.*")
    )


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's `key`, `fingerprint` and `root`, the smallest fingerprint in its connected component."""
    fingerprints = materialize_to_parquet(compute_simhashes(docs, shingle_words))
    roots = find_component_roots(
        build_fingerprint_edges(fingerprints, max_distance)
    ).withColumnRenamed("child", "fingerprint")
    joined_df = fingerprints.join(roots, "fingerprint", "left")
    return joined_df.select(
        "key", "fingerprint", coalesce("parent", "fingerprint").alias("root")
    )


def _majority_vote_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the bitwise majority of each row's hashes byte by byte, multiplying byte histograms by a bit table."""
    bit_table = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1).astype(
        np.float64
    )
    for chunk in (
        batch[row_slice]
        for batch in batches
        for row_slice in iter_batch_slices(batch["hashes"], _HASHES_PER_BATCH)
    ):
        row_indices = owners(chunk["hashes"])
        hash_bytes = chunk["hashes"].flatten().to_numpy().view(np.uint8).reshape(-1, 8)
        fingerprints = np.zeros((len(chunk), 8), np.uint8)
        for byte_index in range(8):
            counts = histograms(row_indices, hash_bytes[:, byte_index], len(chunk), 256)
            fingerprints[:, byte_index] = np.packbits(
                2 * (counts @ bit_table) > counts.sum(axis=1, keepdims=True)
            )
        yield pa.record_batch(
            {"key": chunk["key"], "fingerprint": fingerprints.view(np.int64).ravel()}
        )
