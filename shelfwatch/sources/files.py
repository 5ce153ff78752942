"""Directory utilities for any file system accessible to Spark."""

from collections.abc import Callable
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import from_arrow_schema

from shelfwatch.runtime import checkpoint_to_storage, repartition_evenly


class Folder:
    """Hadoop FileSystem wrapper for a directory that may not exist yet. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _resolve(self, rel_path: str):
        return self._hadoop_path(f"{self.path}/{rel_path}")

    @property
    def uri(self) -> str:
        """The directory's fully qualified, ASCII-encoded URI."""
        return (
            self._system.makeQualified(self._resolve(""))
            .toUri()
            .toASCIIString()
            .rstrip("/")
        )

    def exists(self, rel_path: str = "") -> bool:
        """Return whether a file or directory exists."""
        return self._system.exists(self._resolve(rel_path))

    def names(self, rel_path: str = "") -> list[str]:
        """Return the sorted names of a directory's immediate children. Intended for small directories."""
        if not self.exists(rel_path):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._resolve(rel_path))
        )

    def glob(self, pattern: str) -> list[str]:
        """Return the relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        matches = self._system.globStatus(self._resolve(pattern)) or []
        return [
            "/".join(match.getPath().toString().split("/")[-depth:])
            for match in matches
        ]

    def mark(self, rel_path: str) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._system.create(self._resolve(rel_path)).close()

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to `target`, which must not already exist."""
        self._system.mkdirs(self._resolve(target).getParent())
        if not self._system.rename(self._resolve(source), self._resolve(target)):
            raise OSError(f"Could not move {source} to {target} in {self.path}.")


def walk(
    spark: SparkSession, list_folders: Callable, listing_schema: pa.Schema
) -> DataFrame:
    """List a directory tree breadth-first, distributing each level across the executors.

    `list_folders` maps Arrow batches of `folder` paths to `listing_schema` batches, with subdirectories in `folder`.
    """
    folders_df = spark.range(1, numPartitions=1).select(lit("").alias("folder"))
    listings = []
    while not listings or not listings[-1].dropna(subset="folder").isEmpty():
        listings.append(
            checkpoint_to_storage(
                folders_df.mapInArrow(list_folders, from_arrow_schema(listing_schema))
            )
        )
        folders_df = repartition_evenly(listings[-1].select("folder").dropna())
    return reduce(DataFrame.union, listings)
