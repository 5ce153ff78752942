"""Mix sources to target weights by pivotal dependent rounding (Deville and Tillé, 1998).

All documents in a source have the same, usually fractional, expected copy count. Rounding independently
would miss the source's target by about the square root of its document count. Instead, pairs of documents
randomly transfer fractional mass until one count is an integer, preserving each expected count and their
total word count. The other document is paired again. Rounding runs as a tree reduction over Spark groups of
bounded size, so a source of any size is distributed across tasks, and one fraction per source reaches the root.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    floor,
    get,
    least,
    lit,
    pmod,
    sequence,
    size,
    spark_partition_id,
    try_divide,
    when,
    xxhash64,
)

from shelfwatch.llm.corpus import deduplicate_by_row_key, row_key, text_or_empty, texts
from shelfwatch.llm.expressions import words
from shelfwatch.operators.ordered import with_running_total
from shelfwatch.runtime import materialize_to_parquet

# Adds a `weight` column to a DataFrame with one row per `source`.
Weights = Callable[[DataFrame], DataFrame]

_REPEATS_PER_ARRAY = 4096


def named_weights(weights: Mapping[str | None, float]) -> Weights:
    """Assign weights by source name. Unlisted sources get a weight of 0."""
    cases = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return lambda sources: sources.withColumn("weight", coalesce(*cases, lit(0.0)))


def cyclic_weights(weights: Sequence[float]) -> Weights:
    """Assign `weights` round-robin to the sources in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        order = col("source").asc_nulls_last()
        partitioned = materialize_to_parquet(
            sources.repartitionByRange(order).withColumn("range", spark_partition_id())
        )
        indexed = with_running_total(partitioned, [], order, col("range"), lit(1))
        weight = get(
            lit([float(weight) for weight in weights]),
            (col("before") % len(weights)).cast("int"),
        )
        return indexed.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def with_source_targets(sources: DataFrame, share: float, max_copies: int) -> DataFrame:
    """Add each source's `target`, allocating `share` times the total `source_size` in proportion to `weight`.

    Targets are capped at `max_copies` times the source's size, and the excess is redistributed until none
    exceeds its cap. Only aggregates are collected to the driver, regardless of the number of sources.
    """
    weight = col("weight")
    cap = max_copies * col("source_size")
    scale = 0.0
    while True:
        is_capped = (weight > 0) & (cap <= scale * weight)
        remaining_budget = share * F.sum("source_size") - F.sum(
            when(is_capped, cap).otherwise(0)
        )
        next_scale = sources.agg(
            try_divide(remaining_budget, F.sum(when(~is_capped, weight)))
        ).first()[0]
        if next_scale is None or next_scale <= scale:
            return sources.withColumn(
                "target", least(cap.cast("double"), scale * weight)
            )
        scale = next_scale


def plan_mix(
    docs: DataFrame,
    assign_weights: Weights,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 4096,
) -> DataFrame:
    """Compute the integer number of `copies` of each row to include in the mix.

    Returns `key`, `doc_id`, `source`, `size` (in words), `source_size`, `target` and `copies`. Each source's last
    fraction is rounded to the nearest integer, so its word count misses the target by at most half of one
    document. The result depends on the rows, `seed` and `fan_in`, but not on row order or partitioning.

    A null text has size 0, and sources with no words are excluded from the mix. A null source is treated as
    its own source. Duplicate rows are each counted and each get an output row. Other columns are ignored.
    """
    if fan_in < 2:
        raise ValueError("fan_in must be at least 2.")
    word_count = size(words(text_or_empty())).cast("long")
    doc_sizes = texts(docs, "source").select(
        row_key("source").alias("key"), "source", word_count.alias("size")
    )
    distinct_docs = materialize_to_parquet(
        doc_sizes.groupBy("key", "source", "size").agg(count("*").alias("rows"))
    )
    sources = distinct_docs.groupBy("source").agg(
        expr("sum(size * rows) AS source_size"), count("*").alias("nodes")
    )
    targets = with_source_targets(
        materialize_to_parquet(assign_weights(sources)), share, max_copies
    ).withColumnRenamed("source", "named")

    sampling_rate = least(
        coalesce(try_divide("target", "source_size"), lit(0.0)), lit(max_copies)
    )
    unrounded = (
        distinct_docs.join(targets, col("source").eqNullSafe(col("named")))
        .withColumns(
            {"due": sampling_rate * col("rows"), "lot": xxhash64("key", lit(seed))}
        )
        .withColumn("node", pmod("lot", "nodes"))
        .drop("named", "weight")
    )
    rounded = _round_in_tree(
        unrounded, targets.agg(F.max("nodes")).first()[0] or 1, fan_in
    )
    plan = _repeat_rows(rounded, col("rows")).withColumn(
        "copies", expr("(CAST(due AS bigint) + repeat) DIV rows")
    )
    return plan.select(
        "key", "key.doc_id", "source", "size", "source_size", "target", "copies"
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`, preserving its id and all other columns."""
    copy_counts = (
        plan.filter("copies > 0").groupBy("key").agg(F.sum("copies").alias("copies"))
    )
    return _repeat_rows(
        deduplicate_by_row_key(docs, "source").join(copy_counts, "key"), col("copies")
    ).select("row.*")


def _round_in_tree(unrounded: DataFrame, n_nodes: int, fan_in: int) -> DataFrame:
    """Round every `due` to an integer. Each level merges `fan_in` nodes and passes up one row per merged node."""
    is_integer = col("due") == floor("due")
    rounded_levels = []
    while n_nodes > 1:
        n_nodes = -(-n_nodes // fan_in)
        merged = unrounded.withColumns(
            {"node": expr(f"node DIV {fan_in}"), "lot": xxhash64("lot")}
        )
        level_result = materialize_to_parquet(
            merged.groupBy("source", "node").applyInArrow(
                _round_node, merged.schema.toNullable()
            )
        )
        rounded_levels.append(level_result.filter(is_integer))
        unrounded = level_result.filter(~is_integer)
    return reduce(
        DataFrame.unionByName,
        rounded_levels,
        unrounded.withColumn("due", F.round("due")),
    )


def _round_node(node: pa.Table) -> pa.Table:
    node = node.sort_by("lot")
    fractions, integer_parts = np.modf(node["due"].to_numpy())
    rng = np.random.default_rng(node["lot"][0].as_py() % 2**64)
    copies = integer_parts + pivotal_round(fractions, node["size"].to_numpy(), rng)
    return node.set_column(node.column_names.index("due"), "due", pa.array(copies))


def pivotal_round(
    fractions: np.ndarray, sizes: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Round all but one fraction to 0 or 1, preserving each expected value and the size-weighted sum."""
    rounded = np.where(sizes > 0, fractions, rng.random(len(sizes)) < fractions)
    while len(fractional_rows := np.flatnonzero((rounded > 0) & (rounded < 1))) > 1:
        first = fractional_rows[:-1:2]
        second = fractional_rows[1::2]
        first_mass = rounded[first] * sizes[first]
        pair_mass = first_mass + rounded[second] * sizes[second]
        max_mass = np.minimum(pair_mass, sizes[first])
        min_mass = np.maximum(pair_mass - sizes[second], 0)
        first_receives = (
            rng.random(len(first)) * (max_mass - min_mass) < first_mass - min_mass
        )
        receiver = np.where(first_receives, first, second)
        donor = np.where(first_receives, second, first)
        rounded[receiver] = np.minimum(pair_mass / sizes[receiver], 1)
        rounded[donor] = np.clip((pair_mass - sizes[receiver]) / sizes[donor], 0, 1)
    return rounded


def _repeat_rows(df: DataFrame, n_repeats: Column) -> DataFrame:
    """Repeat each row at least once, with a zero-based `repeat` index. Exploding in two stages keeps arrays small."""
    block_start = col("first")
    blocks = df.withColumn(
        "first", explode(sequence(lit(0), n_repeats - 1, lit(_REPEATS_PER_ARRAY)))
    )
    return blocks.withColumn(
        "repeat",
        explode(
            sequence(
                block_start, least(block_start + _REPEATS_PER_ARRAY, n_repeats) - 1
            )
        ),
    )
