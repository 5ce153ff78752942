"""Detect snapshots whose Gold tables are out of sync with Silver."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, inline, least, lit, struct, when

from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.operators.star import build_star
from shelfwatch.runtime import shuffle_partition_count
from shelfwatch.schemas import GOLD, SNAPSHOT_KEY
from shelfwatch.sources.lake import Lake


def gold_staleness(lake: Lake) -> DataFrame:
    """Reconcile Gold with Silver (read-only), returning one row per Gold table and snapshot in either layer.

    `state` is 'current' if no rows are missing or surplus, 'missing' if none are stored, and 'stale' otherwise.
    Rows are compared on all columns: a modified row is both missing and surplus, and each extra copy is surplus.
    """
    expected = build_star(lake.silver.read(), _repartition_by_snapshot)
    stored = lake.star()
    # Discard the shared partitioning so the four tables run in separate tasks instead of sharing one task's memory.
    comparisons = (
        prepare_for_skew_join(
            _compare_rows(
                table, expected[table], _repartition_by_snapshot(stored[table])
            )
        )
        for table in GOLD
    )
    counts = (
        reduce(DataFrame.unionByName, comparisons)
        .groupBy(SNAPSHOT_KEY)
        .agg(array(*map(_counts_of, GOLD)).alias("tables"))
        .select(*SNAPSHOT_KEY, inline("tables"))
    )
    state = (
        when(col("missing_rows") + col("surplus_rows") == 0, "current")
        .when(col("stored_rows") == 0, "missing")
        .otherwise("stale")
    )
    return counts.select(
        *SNAPSHOT_KEY,
        "gold_table",
        state.alias("state"),
        *counts.drop(*SNAPSHOT_KEY, "gold_table").columns,
    )


def _repartition_by_snapshot(rows: DataFrame, *key: str) -> DataFrame:
    """Co-partition both sides by snapshot so that expected rows are compared without another shuffle."""
    return rows.repartition(shuffle_partition_count(rows.sparkSession), *SNAPSHOT_KEY)


def _compare_rows(table: str, expected: DataFrame, stored: DataFrame) -> DataFrame:
    """Count the `expected`, `stored` and matching (`both`) rows per snapshot."""
    combined = expected.withColumn("is_stored", lit(False)).unionByName(
        stored.withColumn("is_stored", lit(True))
    )
    return (
        combined.groupBy(expected.columns)
        .agg(
            count_if(~col("is_stored")).alias("expected"),
            count_if("is_stored").alias("stored"),
        )
        .withColumn("both", least("expected", "stored"))
        .groupBy(SNAPSHOT_KEY)
        .agg(*(F.sum(name).alias(name) for name in ("expected", "stored", "both")))
        .withColumn("gold_table", lit(table))
    )


def _counts_of(table: str) -> Column:
    expected = col("expected")
    stored = col("stored")
    matched = col("both")
    is_target_table = col("gold_table") == table
    metrics = {
        "expected": expected,
        "stored": stored,
        "missing": expected - matched,
        "surplus": stored - matched,
    }
    sums = (
        F.sum(when(is_target_table, metric).otherwise(0)).alias(f"{name}_rows")
        for name, metric in metrics.items()
    )
    return struct(lit(table).alias("gold_table"), *sums)
