"""Ordered window operations that scale to groups of any size.

A plain window sends a whole group to one task. These operators split each group into blocks of
consecutive rows, compute within each block, and exchange only one summary row per block.
`block_id` must be non-decreasing along `order_by`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lag, least, shiftright


def with_running_total(
    df: DataFrame,
    group_key: Sequence[str],
    order_by: Column,
    block_id: Column,
    weight: Column,
) -> DataFrame:
    """Add `before`, the cumulative weight of the group's preceding rows, and the group's `total`."""
    blocked_df = df.withColumns({"_block": block_id, "_weight": weight})
    across_blocks = Window.partitionBy(*group_key).orderBy("_block")
    offsets = (
        blocked_df.groupBy(*group_key, "_block")
        .agg(F.sum("_weight").alias("_weight"))
        .select(
            *group_key,
            "_block",
            (F.sum("_weight").over(across_blocks) - col("_weight")).alias("_offset"),
            F.sum("_weight").over(Window.partitionBy(*group_key)).alias("total"),
        )
    )
    within_block = (
        Window.partitionBy(*group_key, "_block")
        .orderBy(order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        blocked_df.join(offsets, [*group_key, "_block"])
        .withColumn(
            "before",
            col("_offset") + F.sum("_weight").over(within_block) - col("_weight"),
        )
        .drop("_block", "_weight", "_offset")
    )


def with_previous(
    df: DataFrame, group_key: Sequence[str], order_by: Column, block_id: Column
) -> DataFrame:
    """Add `previous`, the value of `order_by` in the group's preceding row. Pass a struct to lag extra columns."""
    blocked_df = df.withColumns({"_block": block_id, "_order": order_by})
    across_blocks = Window.partitionBy(*group_key).orderBy("_block")
    boundary_values = (
        blocked_df.groupBy(*group_key, "_block")
        .agg(F.max("_order").alias("_last"))
        .select(
            *group_key, "_block", lag("_last").over(across_blocks).alias("_handed_over")
        )
    )
    within_block = Window.partitionBy(*group_key, "_block").orderBy("_order")
    return (
        blocked_df.join(boundary_values, [*group_key, "_block"])
        .withColumn(
            "previous", coalesce(lag("_order").over(within_block), "_handed_over")
        )
        .drop("_block", "_order", "_handed_over")
    )


def with_running_min(
    df: DataFrame,
    group_key: Sequence[str],
    order_by: Column,
    block_id: Column,
    value_col: str,
) -> DataFrame:
    """Add `lowest`, the group's running minimum of `value_col`, including the current row. Nulls are ignored."""
    blocked_df = df.withColumn("_block", block_id)
    preceding_blocks = (
        Window.partitionBy(*group_key)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    prefix_minimums = (
        blocked_df.groupBy(*group_key, "_block")
        .agg(F.min(value_col).alias(value_col))
        .select(
            *group_key,
            "_block",
            F.min(value_col).over(preceding_blocks).alias("_handed_over"),
        )
    )
    within_block = Window.partitionBy(*group_key, "_block").orderBy(order_by)
    return (
        blocked_df.join(prefix_minimums, [*group_key, "_block"])
        .withColumn(
            "lowest", least(F.min(value_col).over(within_block), "_handed_over")
        )
        .drop("_block", "_handed_over")
    )


def compute_medians(
    histogram: DataFrame, group_key: Sequence[str], value_col: str, count_col: str
) -> DataFrame:
    """Return each group's exact `median` from the counts of its distinct 32-bit values.

    Blocks of 2**16 values limit every window partition to 2**16 rows.
    """
    value = col(value_col)
    cumulative_counts = with_running_total(
        histogram, group_key, value, shiftright(value, 16), col(count_col)
    )
    preceding_count = col("before")
    total = col("total")
    spans_midpoint = (2 * preceding_count <= total) & (
        2 * (preceding_count + col(count_col)) >= total
    )
    return (
        cumulative_counts.filter(spans_midpoint)
        .groupBy(*group_key)
        .agg(avg(value).alias("median"))
    )


def top_per_group(
    df: DataFrame, group_key: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Keep each group's top `k` rows, numbered from 1 in `place`.

    Spark applies the limit within every task before the shuffle, so no task has to receive an entire group.
    """
    row_number = F.row_number().over(Window.partitionBy(*group_key).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(col("place") <= k)
