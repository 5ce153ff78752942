"""Exact top-k co-occurrences per item, without exploding baskets into one row per pair.

Items with identical basket sets form an equivalence class, represented by its smallest item. The classes are
hashed into blocks, and their co-occurrence matrix is computed tile by tile. Each tile emits only its top counts.
Most items use a strip tile: one block against all co-occurring items, which shuffles their baskets whole.
A hot item (`is_busy`), which is in a large basket or in very many baskets, would skew its strip. It uses square
tiles instead, one per pair of blocks, where each row holds only one block's slice of a basket.
"""

import math
from collections.abc import Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfwatch.operators.ordered import top_per_group
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.runtime import checkpoint_to_storage, shuffle_partition_count

MEETINGS_PER_TILE = 4_000_000
MAX_UNSPLIT_BASKET_SIZE = 256


def find_top_cooccurrences(
    entries: DataFrame, basket_key: Sequence[str], k: int
) -> DataFrame:
    """Return the top `k` co-occurring items for each string `item`: `place`, `companion`, `shared` and `overlap`.

    `entries` has one row per basket and item. Ties go to the smaller `companion`. `overlap` is the Jaccard
    similarity: `shared` divided by the number of baskets containing either item.
    """
    entries = checkpoint_to_storage(entries.select(*basket_key, "item"))
    # Identify equal basket sets by their size and a 128-bit digest.
    digest = (
        bit_xor(xxhash64(lit(half), *basket_key)).alias(half)
        for half in ("high", "low")
    )
    items = checkpoint_to_storage(
        entries.groupBy("item").agg(
            struct(count("*").alias("baskets"), *digest).alias("set")
        )
    )
    # Keep `k + 1` candidates throughout, because self-pairs are only removed at the end.
    classes = checkpoint_to_storage(
        top_per_group(items, ["set"], ["item"], k + 1)
        .groupBy("set")
        .agg(F.min("item").alias("item"), collect_list("item").alias("smallest"))
    )
    class_entries = checkpoint_to_storage(
        entries.join(
            prepare_for_skew_join(classes.select("item", "set.baskets")), "item"
        )
    )
    pair_counts = _top_counts_per_tile(class_entries, basket_key, k + 1)

    order_by = [desc("shared"), "companion"]
    union_size = col("set.baskets") + col("baskets") - col("shared")
    candidates = (
        top_per_group(pair_counts, ["item"], order_by, k + 1)
        .join(
            classes.select(col("item").alias("companion"), "set.baskets", "smallest"),
            "companion",
        )
        .join(classes.select("item", "set"), "item")
        .select(
            "set",
            "shared",
            (col("shared") / union_size).alias("overlap"),
            explode("smallest").alias("companion"),
        )
    )
    item_pairs = items.join(
        prepare_for_skew_join(top_per_group(candidates, ["set"], order_by, k + 1)),
        "set",
    )
    top_pairs = top_per_group(
        item_pairs.filter("item <> companion"), ["item"], order_by, k
    )
    return top_pairs.select("item", "place", "companion", "shared", "overlap")


def _top_counts_per_tile(
    entries: DataFrame, basket_key: Sequence[str], k: int
) -> DataFrame:
    """Return each item's top `k` co-occurrence counts within each of its tiles, including self-pairs."""
    basket_stats = entries.groupBy(*basket_key).agg(
        count("*").alias("length"), F.max("baskets").alias("baskets")
    )
    summary = basket_stats.agg(
        F.sum(F.pow("length", 2)), F.max("length"), F.max("baskets")
    ).first()
    num_pairs, max_basket_size, max_item_frequency = (value or 1 for value in summary)
    hot_threshold = MEETINGS_PER_TILE // min(max_basket_size, MAX_UNSPLIT_BASKET_SIZE)
    entries = entries.withColumn("is_busy", col("baskets") > hot_threshold)
    if max_basket_size > MAX_UNSPLIT_BASKET_SIZE:
        large_baskets = prepare_for_skew_join(
            basket_stats.filter(col("length") > MAX_UNSPLIT_BASKET_SIZE)
        )
        large_basket_items = (
            entries.join(large_baskets, list(basket_key), "left_semi")
            .select("item", lit(True).alias("in_long"))
            .distinct()
        )
        flagged_entries = entries.join(
            prepare_for_skew_join(large_basket_items), "item", "left"
        )
        entries = checkpoint_to_storage(
            flagged_entries.withColumn("is_busy", coalesce("in_long", "is_busy"))
        )

    tilings = [_build_strip_tiles(entries, basket_key, num_pairs)]
    if max_basket_size > MAX_UNSPLIT_BASKET_SIZE or max_item_frequency > hot_threshold:
        tilings.append(_build_square_tiles(entries, basket_key))
    output_schema = "item string, companion string, shared long"
    counts = (
        tiles.applyInArrow(lambda tile: _count_tile(tile, k), output_schema)
        for tiles in tilings
    )
    return reduce(DataFrame.union, counts)


def _build_strip_tiles(
    entries: DataFrame, basket_key: Sequence[str], num_pairs: float
) -> GroupedData:
    """Pair each non-hot item with its full baskets: one row per entry, regardless of the number of blocks."""
    num_blocks = max(
        math.ceil(num_pairs / MEETINGS_PER_TILE),
        entries.sparkSession.sparkContext.defaultParallelism,
    )
    return (
        entries.dropna(subset=list(basket_key))
        .groupBy(*basket_key)
        .agg(
            sort_array(collect_list("item")).alias("companions"),
            collect_list(when(~col("is_busy"), col("item"))).alias("owners"),
        )
        .select(explode("owners").alias("item"), "companions")
        .select(
            _block(num_blocks).alias("row"),
            array("item").alias("items"),
            "companions",
            lit(1).alias("count"),
        )
        .repartitionById(num_blocks, "row")
        .groupBy("row")
    )


def _build_square_tiles(entries: DataFrame, basket_key: Sequence[str]) -> GroupedData:
    """Pair each block's hot items in a basket with each block's slice of that basket."""
    pairs_per_basket = entries.groupBy(*basket_key).agg(
        (count_if("is_busy") * count("*")).alias("meetings")
    )
    num_pairs = pairs_per_basket.agg(F.sum("meetings")).first()[0]
    num_partitions = shuffle_partition_count(entries.sparkSession)
    block_id = _block(
        math.ceil(math.sqrt(max(num_pairs / MEETINGS_PER_TILE, num_partitions)))
    )
    hot_slices, all_slices = (
        df.groupBy(*basket_key, block_id).agg(sort_array(collect_list("item")))
        for df in (entries.filter("is_busy"), entries)
    )
    # Pre-aggregate identical slices before the shuffle, so a very frequent item does not skew any tile.
    return (
        hot_slices.toDF(*basket_key, "row", "items")
        .join(all_slices.toDF(*basket_key, "column", "companions"), list(basket_key))
        .groupBy("row", "column", "items", "companions")
        .count()
        .repartition(num_partitions, "row", "column")
        .groupBy("row", "column")
    )


def _block(num_blocks: int) -> Column:
    return pmod(xxhash64("item"), lit(num_blocks)).cast("int")


def _count_tile(tile: pa.Table, k: int) -> pa.Table:
    items = tile["items"].combine_chunks()
    companions = tile["companions"].combine_chunks()
    names = pc.unique(pa.chunked_array([items.flatten(), companions.flatten()])).sort()
    encoded_companions = pa.ListArray.from_arrays(
        companions.offsets, pc.index_in(companions.values, names)
    )
    entry_baskets = encoded_companions.take(items.value_parent_indices())
    entry_idx = entry_baskets.value_parent_indices().to_numpy()

    encoded_items = pc.index_in(items.flatten(), names).to_numpy().astype(np.int64)
    pair_ids, pair_idx = np.unique(
        encoded_items[entry_idx] * len(names) + entry_baskets.flatten().to_numpy(),
        return_inverse=True,
    )
    counts = np.bincount(
        pair_idx, tile["count"].take(items.value_parent_indices()).to_numpy()[entry_idx]
    ).astype(np.int64)
    item_ids, companion_ids = np.divmod(pair_ids, len(names))

    # The sort is stable, so co-occurring items with equal counts stay in name order.
    order = np.lexsort((-counts, item_ids))
    top_idx = order[np.arange(len(order)) - np.searchsorted(item_ids, item_ids) < k]
    return pa.table(
        {
            "item": names.take(item_ids[top_idx]),
            "companion": names.take(companion_ids[top_idx]),
            "shared": counts[top_idx],
        }
    )
