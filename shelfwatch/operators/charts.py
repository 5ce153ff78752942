"""Build charts: the canonical daily ranking of each list.

A chart uses only the day's latest run id, and each product's best-ranked card within that run.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when

from shelfwatch.operators.cards import keep_best_ranked
from shelfwatch.operators.skew import prepare_for_skew_join
from shelfwatch.schemas import CHART_KEY

UNKNOWN = "unknown"
SCORING_PLACES = 100


def charts(silver: DataFrame) -> DataFrame:
    """Return one row per chart, with its latest `run_id`."""
    return silver.groupBy(CHART_KEY).agg(F.max("run_id").alias("run_id"))


def chart_rows(
    silver: DataFrame, *columns: str, of: DataFrame | None = None
) -> DataFrame:
    """Return one row per chart and product, with its `ranking` and the named Silver columns.

    `of` is `charts(silver)` with extra columns to join onto the rows. Computing per-list values
    there keeps a list with a large share of all cards from skewing the join.
    """
    join_key = [*CHART_KEY, "run_id"]
    latest_runs = prepare_for_skew_join(charts(silver) if of is None else of)
    best_ranked = keep_best_ranked(silver, [*join_key, "id_producto"], columns)
    return best_ranked.join(
        latest_runs, join_key, "left_semi" if of is None else "inner"
    )


def with_chart_labels(
    charts_df: DataFrame, lists: DataFrame, *labels: str
) -> DataFrame:
    """Add list labels to charts, for use with `chart_rows`.

    Spark overestimates the size of a join. Without the hint it would broadcast the rows instead of the charts.
    """
    return with_list_labels(charts_df, lists, *labels).hint("shuffle_hash")


def with_list_labels(df: DataFrame, lists: DataFrame, *labels: str) -> DataFrame:
    """Look up each list's `store` or `category` in `lists`, filling missing values with 'unknown'."""
    return df.join(lists.select("list_id", *labels), "list_id", "left").fillna(
        UNKNOWN, list(labels)
    )


def window_by_date(*partition_key: str) -> WindowSpec:
    """Return a window per key, ordered by date. With one row per date, the date range bounds the partition size."""
    return Window.partitionBy(*partition_key).orderBy("fecha_ingesta")


def ranking_block() -> Column:
    """Bucket rankings into contiguous blocks, so a very long chart is not sorted by a single task."""
    return shiftright("ranking", 16)


def points() -> Column:
    """Score a chart row: 100 points for rank 1 down to 1 point for rank 100, otherwise 0."""
    ranking = col("ranking")
    return when(
        ranking.between(1, SCORING_PLACES), SCORING_PLACES + 1 - ranking
    ).otherwise(0)
