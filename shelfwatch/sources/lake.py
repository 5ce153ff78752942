"""Data lake layout: Bronze, Silver, the four Gold tables and each stage's rejected records.

    <root>/bronze/year=2026/month=12/day=07/
    <root>/silver/year=.../
    <root>/gold/<table>/year=.../
    <root>/rejected/<stage>/year=.../
    <root>/reworks/year=.../

The partition date is always derived from the run id, never from a card's own values.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, when

from shelfwatch.functions.times import day_parts, is_valid_run
from shelfwatch.runtime import cached, new_folder_path
from shelfwatch.schemas import (
    BRONZE,
    CARD_KEY,
    GOLD,
    INT,
    REJECTIONS,
    REWORKS,
    SILVER,
    SNAPSHOT_KEY,
    TEXT,
    schema,
)
from shelfwatch.sources.files import Folder
from shelfwatch.sources.partitioned import PartitionedTable, shard, shard_count

STAGES = ("bronze", "silver", "gold")


def run_day_partitions_with_fallback() -> dict[str, Column]:
    """Return run date partition expressions, falling back to year=0000/month=00/day=00 for invalid run ids."""
    run_id = col("run_id")
    return day_parts(when(is_valid_run(run_id), run_id).otherwise("00000000"))


def in_run_order(rows: DataFrame, *key: str) -> DataFrame:
    """Range-partition by run so each task covers few date partitions. `key` further splits very large snapshots.

    Grouping by snapshot and `key`, and writing the result, then require no additional shuffle.
    """
    return rows.repartitionByRange("run_id", "list_id", *key)


class Scope(NamedTuple):
    """The distinct snapshot or fetch keys that a job processes, and the partitions that contain them."""

    keys: DataFrame
    folders: list[str]

    def dated(self, rows: DataFrame) -> DataFrame:
        """Filter out snapshots with an invalid run id. The filter is skipped if the scope has none, as is typical."""
        if any(folder.startswith("year=0000/") for folder in self.folders):
            return rows.filter(is_valid_run(col("run_id")))
        return rows

    def rows_in(self, table: PartitionedTable) -> DataFrame:
        """Read the rows of `table` that match this scope's keys.

        A job usually covers entire date partitions, so check the stored keys first to avoid joining every row.
        """
        stored_df = table.read(self.folders)
        key_cols = self.keys.columns
        if (
            stored_df.select(key_cols)
            .distinct()
            .join(self.keys, key_cols, "left_anti")
            .isEmpty()
        ):
            return stored_df
        return stored_df.join(self.keys, key_cols, "left_semi")


class Lake:
    """The data lake tables under one root directory.

    Reprocessing a snapshot rewrites its partition. For very large daily volumes, create the lake with `shards`
    above 1 to split each day by list into that many `shard=` partitions. The shard count is persisted.
    """

    def __init__(self, spark: SparkSession, root: str, shards: int | None = None):
        self.spark = spark
        self.folder = Folder(spark, root)
        shards = shard_count(self.folder, shards, default=1)
        shard_spec = {"shard": shard("list_id", shards)} if shards > 1 else {}
        day_spec = day_parts(col("run_id")) | shard_spec
        fallback_spec = run_day_partitions_with_fallback() | shard_spec

        def open_table(name, columns, partitions, sort_cols):
            return PartitionedTable(
                spark, f"{self.folder.path}/{name}", columns, partitions, sort_cols
            )

        # Bronze tracks the fetch attempt. Both Bronze and Silver track the source file of imported rows.
        self.bronze = open_table(
            "bronze", schema(*BRONZE, attempt=INT, source_file=TEXT), day_spec, CARD_KEY
        )
        self.silver = open_table(
            "silver", schema(*SILVER, source_file=TEXT), day_spec, CARD_KEY
        )
        self.gold = {
            name: open_table(f"gold/{name}", GOLD[name], day_spec, SNAPSHOT_KEY)
            for name in GOLD
        }
        self.rejected = {
            stage: open_table(f"rejected/{stage}", REJECTIONS, fallback_spec, CARD_KEY)
            for stage in STAGES
        }
        self.reworks = open_table("reworks", REWORKS, fallback_spec, SNAPSHOT_KEY)

    def folders_of(self, rows: DataFrame) -> list[str]:
        """Return the relative partition paths for the snapshots in `rows`. They are the same in every table."""
        return self.rejected["bronze"].folders_of(rows)

    @contextmanager
    def scope_of(
        self, rows: DataFrame, key: Sequence[str] = SNAPSHOT_KEY
    ) -> Iterator[Scope]:
        """Yield a scope with the distinct keys of `rows`, cached for reuse across all tables that a job updates."""
        with cached(rows.select(*key).distinct()) as keys_df:
            yield Scope(keys_df, self.folders_of(keys_df))

    def star(self) -> dict[str, DataFrame]:
        """Read the four Gold star schema tables, keyed by table name."""
        return {
            name: table.read().select(table.columns.names)
            for name, table in self.gold.items()
        }

    def rejections(self) -> DataFrame:
        """Read the rejected records from all stages, with their rejection reasons."""
        return reduce(
            DataFrame.unionByName,
            (t.read().select(REJECTIONS.names) for t in self.rejected.values()),
        )


def new_lake(spark: SparkSession) -> Lake:
    """Create an empty lake in the session's shared directory."""
    return Lake(spark, new_folder_path(spark, "lake"))
