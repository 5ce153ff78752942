"""Helpers for joins on skewed keys."""

from pyspark.sql import DataFrame

_MAX_PARTITIONS = 2**31 - 1


def prepare_for_skew_join(aggregated: DataFrame) -> DataFrame:
    """Prepare an aggregated DataFrame for a join on a potentially skewed key.

    Spark's adaptive query execution splits skewed partitions only if both sides come directly from a shuffle.
    An aggregate is already partitioned by its key, so it would be joined without a shuffle, in one task per key.
    This coalesce merges no partitions; it only hides the existing partitioning from the planner.
    """
    return aggregated.coalesce(_MAX_PARTITIONS)
