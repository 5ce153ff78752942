"""Versioned Parquet tables with atomic full-table overwrites."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from shelfwatch.sources.files import Folder
from shelfwatch.sources.tables import empty_dataframe

_PUBLISHED = "_PUBLISHED"


class VersionedTable:
    """A table that stores each version in a numbered directory and serves the latest published one.

    An interrupted write leaves an unpublished directory, so readers see either the old version or the new
    one, never a mix. Earlier versions remain until the storage retention policy expires them.
    """

    def __init__(self, spark: SparkSession, path: str, columns: StructType):
        self.spark = spark
        self.columns = columns
        self._folder = Folder(spark, path)

    def current_path(self) -> str | None:
        """Return the path of the latest published version, or None if nothing has been published."""
        for version in reversed(self._versions()):
            if self._folder.exists(f"{version}/{_PUBLISHED}"):
                return f"{self._folder.path}/{version}"
        return None

    def read(self) -> DataFrame:
        """Read the latest published version, or return an empty DataFrame if there is none."""
        if path := self.current_path():
            return self.spark.read.schema(self.columns).parquet(path)
        return empty_dataframe(self.spark, self.columns)

    def publish(self, df: DataFrame) -> str:
        """Publish `df` as a new table version and return its path."""
        version = (
            f"v{max((int(name[1:]) for name in self._versions()), default=0) + 1:08d}"
        )
        path = f"{self._folder.path}/{version}"
        df.select(self.columns.names).write.parquet(path, compression="zstd")
        self._folder.mark(f"{version}/{_PUBLISHED}")
        return path

    def _versions(self) -> list[str]:
        return [
            name
            for name in self._folder.names()
            if name[0] == "v" and name[1:].isdigit()
        ]
