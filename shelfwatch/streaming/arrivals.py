"""Helpers for reading file streams and processing them with foreachBatch."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream Parquet files from a directory and its subdirectories."""
    # By default, maxFileAge makes Spark ignore files a week older than the latest one it has seen.
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge="36500d"
    )
    return (
        reader.option("maxFilesPerTrigger", max_files_per_trigger)
        if max_files_per_trigger
        else reader
    ).parquet(path)


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame], object],
    checkpoint_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a foreachBatch query that checkpoints to `checkpoint_dir` on shared storage.

    The batch ID is added as the `batch` column and stays the same when a batch is replayed after a restart.
    The query stops once all available data is processed, unless `trigger_interval` is set.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_id: process_batch(
                batch_df.withColumn("batch", lit(batch_id).cast("long"))
            )
        )
        .option("checkpointLocation", checkpoint_dir)
        .trigger(**trigger)
        .start()
    )
