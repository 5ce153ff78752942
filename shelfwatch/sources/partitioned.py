"""Parquet tables with partition-level updates.

A row's partition is derived from its key, so an update reads and rewrites only the affected partitions.
Data is stored as plain ZSTD Parquet in Hive-style `name=value` directories, readable by any engine.
Concurrent writers are not supported.
"""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.functions import concat, concat_ws, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfwatch.operators.sieve import KeyFilter, join_keys
from shelfwatch.runtime import estimated_bytes
from shelfwatch.schemas import TEXT, schema
from shelfwatch.sources.files import Folder
from shelfwatch.sources.tables import empty_dataframe

DEFAULT_SHARDS = 8
_SHARD_MARKER = "_shards-"
_SWAPS = "_swaps"
_READY = "_READY"
_WITHDRAWN = "_withdrawn"
# Sorting rows in memory takes roughly 20 times their on-disk size.
_STORED_BYTES_PER_SORT = 8 * 2**20


def shard_count(folder: Folder, requested: int | None, default: int) -> int:
    """Return the shard count that a directory was created with, recording it on first use."""
    recorded = [
        int(name[len(_SHARD_MARKER) :])
        for name in folder.names()
        if name.startswith(_SHARD_MARKER)
    ]
    if recorded and requested not in (None, recorded[0]):
        raise ValueError(
            f"{folder.path} has {recorded[0]} shards and cannot be opened with {requested}."
        )
    if not recorded:
        folder.mark(f"{_SHARD_MARKER}{requested or default}")
    return recorded[0] if recorded else requested or default


def shard(key: str, shards: int) -> Column:
    """Hash a key column into a fixed number of shards."""
    return pmod(xxhash64(key), lit(shards))


def partition_path(partitions: Mapping[str, Column]) -> Column:
    """Format partition values as a relative path, such as `year=2026/month=12/day=07`."""
    return concat_ws(
        "/",
        *(
            concat(lit(f"{name}="), value.cast("string"))
            for name, value in partitions.items()
        ),
    )


class PartitionedTable:
    """A Parquet table at `path`, partitioned by the `partitions` expressions and sorted by `order`."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: StructType,
        partitions: Mapping[str, Column],
        order: Sequence[str] = (),
    ):
        self.spark = spark
        self.columns = columns
        self._folder = Folder(spark, path)
        self._partitions = dict(partitions)
        self._order = order
        self._stored = schema(
            *columns, **{name: TEXT for name in partitions if name not in columns.names}
        )

    @property
    def path(self) -> str:
        """The table's root directory."""
        return self._folder.path

    def is_unwritten(self) -> bool:
        """Return whether the table has no partition directories, without running a Spark job."""
        return not any("=" in name for name in self._folder.names())

    def folders_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition paths of `df`. The result is bounded by the date range and shard count."""
        return sorted(
            row[0]
            for row in df.select(partition_path(self._partitions)).distinct().collect()
        )

    def within(self, df: DataFrame, folders: Iterable[str]) -> DataFrame:
        """Filter `df` to the partitions listed in `folders`."""
        return df.filter(partition_path(self._partitions).isin(list(folders)))

    def read(self, folders: Iterable[str] | None = None) -> DataFrame:
        """Read the table with its partition columns. If `folders` is given, list and read only those partitions."""
        paths = [
            f"{self.path}/{folder}"
            for folder in self._existing([""] if folders is None else folders)
        ]
        if not paths:
            return empty_dataframe(self.spark, self._stored)
        return (
            self.spark.read.schema(self._stored)
            .option("basePath", self.path)
            .parquet(*paths)
        )

    def overwrite(
        self, df: DataFrame, folders: Iterable[str] = (), arranged: bool = False
    ) -> None:
        """Overwrite the partitions present in `df`, and drop any in `folders` that receive no rows.

        New partitions are fully staged under `_swaps` before any is moved into place. Old partitions are
        archived unchanged under `_withdrawn`, so a failure cannot cause data loss.
        """
        self.recover()
        staging_dir = f"{_SWAPS}/{datetime.now(UTC):%Y%m%d_%H%M%S}-{uuid.uuid4().hex}"
        self._writer(df, arranged).parquet(f"{self.path}/{staging_dir}/new")
        for folder in self._existing(folders):
            if not self._folder.exists(f"{staging_dir}/new/{folder}"):
                self._folder.mark(f"{staging_dir}/emptied/{folder}")
        self._folder.mark(f"{staging_dir}/{_READY}")
        self.recover()

    def recover(self) -> None:
        """Commit any fully staged overwrite, resuming where a previous attempt was interrupted.

        Partitions may be missing until the commit finishes, so writers call this before reading rows to merge.
        """
        partition_glob = "/".join(f"{name}=*" for name in self._partitions)
        for marker in self._folder.glob(f"{_SWAPS}/*/{_READY}"):
            staging_dir = marker.removesuffix(f"/{_READY}")
            for tombstone in self._folder.glob(
                f"{staging_dir}/emptied/{partition_glob}"
            ):
                self._set_aside(
                    staging_dir, tombstone.removeprefix(f"{staging_dir}/emptied/")
                )
            self._move_in(staging_dir)
            self._folder.move(staging_dir, staging_dir.replace(_SWAPS, _WITHDRAWN))

    def compact(self, folders: Iterable[str] | None = None) -> None:
        """Compact the small files left by repeated inserts, in all partitions or only those in `folders`."""
        self.recover()
        self.overwrite(self.read(folders))

    def replace(
        self,
        df: DataFrame,
        keys: DataFrame,
        folders: Sequence[str] | None = None,
        arranged: bool = False,
    ) -> list[str]:
        """Replace all stored rows that match `keys` with `df`, and return the partition paths.

        Keys with no new rows are deleted. Only partitions that contain a matching key are rewritten;
        the others are appended to. Pass `folders` if the keys' partitions are already known.
        Set `arranged` if `df` is already clustered so that each task covers few partitions. Both the new
        rows and the retained rows are then written without a shuffle.
        """
        folders = self.folders_of(keys) if folders is None else folders
        to_rewrite = self._holding(keys, folders)
        to_append = set(self._existing(folders)) - set(to_rewrite)
        if to_append:
            self._append(self.within(df, to_append), arranged)
            df = self.within(df, set(folders) - to_append)
        if len(to_append) < len(folders):
            if to_rewrite:
                retained_df = (
                    self._arranged_without(keys, to_rewrite)
                    if arranged
                    else exclude_keys(self.read(to_rewrite), keys)
                )
                df = self._conform(retained_df).union(self._conform(df))
            self.overwrite(df, to_rewrite, arranged)
        return [f"{self.path}/{folder}" for folder in self._existing(folders)]

    def withdraw(self, keys: DataFrame, folders: Sequence[str]) -> None:
        """Delete the rows that match `keys` from `folders`, rewriting only the partitions with matches."""
        if to_rewrite := self._holding(keys, folders):
            self.overwrite(exclude_keys(self.read(to_rewrite), keys), to_rewrite)

    def insert(
        self, df: DataFrame, key: Sequence[str], folders: Sequence[str] | None = None
    ) -> None:
        """Append the rows whose key is not already stored. This is idempotent and rewrites no files."""
        self.recover()
        stored_df = self.read(self.folders_of(df) if folders is None else folders)
        self._append(exclude_keys(df, stored_df.select(*key)))

    def _append(self, df: DataFrame, arranged: bool = False) -> None:
        # With the default attempt id, Hadoop would also commit partial output left by a killed append.
        attempt_options = {
            "mapreduce.job.application.attempt.id": uuid.uuid4().int % 2**31
        }
        self._writer(df, arranged).mode("append").options(**attempt_options).parquet(
            self.path
        )

    def _arranged_without(self, keys: DataFrame, folders: Sequence[str]) -> DataFrame:
        """Read the rows in `folders` that do not match `keys`, clustered so that each task covers few partitions.

        Spark splits a scan by core count, so multiple scans keep each task small enough to sort in memory.
        """
        stored_df = self.read(folders)
        bytes_per_scan = (
            self.spark.sparkContext.defaultParallelism * _STORED_BYTES_PER_SORT
        )
        num_scans = min(len(folders), estimated_bytes(stored_df) // bytes_per_scan + 1)
        scans = (
            [self.read(folders[offset::num_scans]) for offset in range(num_scans)]
            if num_scans > 1
            else [stored_df]
        )
        key_filter = KeyFilter(stored_df, keys)
        joined_df = key_filter.undecided(stored_df, "left_anti").hint(
            "rebalance", *self._partitions
        )
        return key_filter.surely_unlisted(reduce(DataFrame.union, scans)).union(
            joined_df
        )

    def _holding(self, keys: DataFrame, folders: Sequence[str]) -> list[str]:
        self.recover()
        if not (existing := self._existing(folders)):
            return []
        return self.folders_of(
            join_keys(
                self.read(existing).select(keys.columns).distinct(), keys, "left_semi"
            )
        )

    def _move_in(self, staging_dir: str, parent: str = "") -> None:
        """Move staged partitions into the table. A new subtree, such as a new month, takes a single rename."""
        for folder in (
            parent + name
            for name in self._folder.names(f"{staging_dir}/new/{parent}")
            if "=" in name
        ):
            if folder.count("/") + 1 < len(self._partitions) and self._folder.exists(
                folder
            ):
                self._move_in(staging_dir, f"{folder}/")
            else:
                self._set_aside(staging_dir, folder)
                self._folder.move(f"{staging_dir}/new/{folder}", folder)

    def _set_aside(self, staging_dir: str, folder: str) -> None:
        if self._folder.exists(folder):
            self._folder.move(folder, f"{staging_dir}/old/{folder}")

    def _existing(self, folders: Iterable[str]) -> list[str]:
        return (
            [folder for folder in folders if self._folder.exists(folder)]
            if self._folder.exists()
            else []
        )

    def _conform(self, df: DataFrame) -> DataFrame:
        input_cols = set(df.columns)
        missing_cols = {
            f.name: lit(None).cast(f.dataType)
            for f in self.columns
            if f.name not in input_cols
        }
        return df.withColumns(missing_cols).select(self.columns.names)

    def _writer(self, df: DataFrame, arranged: bool) -> DataFrameWriter:
        df = self._conform(df).withColumns(self._partitions)
        if not arranged:
            # Rebalancing produces one file per small partition and splits large partitions across tasks.
            df = df.hint("rebalance", *self._partitions)
        return (
            df.sortWithinPartitions(*self._partitions, *self._order)
            .write.partitionBy(*self._partitions)
            .option("compression", "zstd")
        )


def sharded_table(
    spark: SparkSession,
    path: str,
    columns: StructType,
    key: str,
    shards: int | None = None,
) -> PartitionedTable:
    """Open a table that is hash-partitioned by `key`. The shard count is persisted on first use."""
    shards = shard_count(Folder(spark, path), shards, DEFAULT_SHARDS)
    return PartitionedTable(spark, path, columns, {"shard": shard(key, shards)}, [key])


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join `df` against `keys` on all columns of `keys`, using null-safe equality."""
    return join_keys(df, keys, "left_anti")
