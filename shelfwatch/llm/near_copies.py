"""Cluster near-duplicate texts using only built-in Spark functions.

A text's smallest shingle hashes are a random sample of its shingles (Broder, 1997), so near-duplicates very
likely share a pair of consecutive hashes, which serves as a blocking key. Texts in a block are compared, on
all their shingles, with one representative instead of pairwise. False negatives are therefore possible,
mostly between very short texts, but false positives are not.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_intersect,
    coalesce,
    count,
    explode,
    greatest,
    least,
    lower,
    size,
    sort_array,
    struct,
    transform,
    xxhash64,
    zip_with,
)

from shelfwatch.llm.expressions import shingles, words
from shelfwatch.operators.components import find_component_roots
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import repartition_if_small, materialize_to_parquet

_SHINGLE_WORDS = 3
_BLOCKING_KEYS_PER_TEXT = 64


def cluster_near_duplicates(texts: DataFrame, min_overlap: float) -> DataFrame:
    """Return each `content` (the id of a non-null `text`) with the smallest id in its connected component as `group`.

    Two texts are linked only if each shares at least the fraction `min_overlap` of its shingles with the other.
    """
    hashes = transform(
        shingles(words(lower("text")), _SHINGLE_WORDS),
        lambda shingle: xxhash64(shingle),
    )
    hashed_texts = materialize_to_parquet(
        repartition_if_small(texts).select(
            "content", sort_array(array_distinct(hashes)).alias("hashes")
        )
    )

    def meets_min_overlap(n_shared: Column) -> Column:
        return n_shared >= min_overlap * greatest("child_size", "parent_size")

    edges = (
        _build_candidate_pairs(hashed_texts)
        .filter(meets_min_overlap(least("child_size", "parent_size")))
        .join(hashed_texts.toDF("child", "child_hashes"), "child")
        .join(hashed_texts.toDF("parent", "parent_hashes"), "parent")
        .filter(
            meets_min_overlap(size(array_intersect("child_hashes", "parent_hashes")))
        )
    )
    roots = find_component_roots(edges.select("child", "parent")).withColumnRenamed(
        "child", "content"
    )
    return hashed_texts.join(roots, "content", "left").select(
        "content", coalesce("parent", "content").alias("group")
    )


def _build_candidate_pairs(hashed_texts: DataFrame) -> DataFrame:
    """Pair each text (`child`) with the representative (`parent`) of each of its blocks, with their shingle counts."""
    first_hashes, second_hashes = (
        F.slice("hashes", start, _BLOCKING_KEYS_PER_TEXT) for start in (1, 2)
    )
    blocking_keys = zip_with(
        first_hashes, second_hashes, lambda first, second: xxhash64(first, second)
    )
    member = struct("content", size("hashes").alias("size"))
    block_members = hashed_texts.select(
        member.alias("member"), blocking_keys.alias("ties")
    ).select("member", explode("ties").alias("tie"))
    representatives = (
        block_members.groupBy("tie")
        .agg(F.min("member").alias("hub"), count("*").alias("tied"))
        .filter("tied > 1")
    )
    pairs = (
        block_members.join(prepare_for_skew_join(representatives), "tie")
        .filter("member <> hub")
        .select("member.*", "hub.*")
    )
    return pairs.toDF("child", "child_size", "parent", "parent_size").distinct()
