"""Monitor shop availability and whether page markup still matches the selectors."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lag,
    lit,
    min_by,
    size,
)

from shelfwatch.operators.charts import with_list_labels
from shelfwatch.operators.extract import (
    CARD_LAYOUT,
    Layout,
    count_classes,
    prepare_for_parsing,
    parse_records,
)
from shelfwatch.operators.gates import is_success
from shelfwatch.schemas import FETCH_KEY, SNAPSHOT_KEY


def fetch_health(pages: DataFrame, lists: DataFrame) -> DataFrame:
    """Count the snapshots per shop and day that succeeded on the first attempt, succeeded on retry or failed.

    A snapshot and all its fetches are attributed to the date of its first fetch.
    """
    succeeded = is_success(col("status"))
    snapshots = (
        pages.select(*FETCH_KEY, "fetched_at", "status")
        .distinct()
        .groupBy(SNAPSHOT_KEY)
        .agg(
            F.min("fetched_at").cast("date").alias("fetch_date"),
            count("*").alias("fetches"),
            min_by(succeeded, "attempt").alias("first_ok"),
            bool_or(succeeded).alias("any_ok"),
            count_if(col("status").isNull()).alias("unanswered"),
        )
    )
    return (
        with_list_labels(snapshots, lists, "store")
        .groupBy("store", "fetch_date")
        .agg(
            count("*").alias("snapshots"),
            F.sum("fetches").alias("fetches"),
            count_if("first_ok").alias("first_try_ok"),
            count_if(col("any_ok") & ~col("first_ok")).alias("recovered"),
            count_if(~col("any_ok")).alias("lost"),
            F.sum("unanswered").alias("unanswered"),
        )
    )


def layout_drift(
    pages: DataFrame,
    lists: DataFrame,
    layout: Layout = CARD_LAYOUT,
    min_increase: Fraction = Fraction(1, 4),
) -> DataFrame:
    """Compute each card field's null rate per shop and day, flagging increases of at least `min_increase`."""

    def count_missing(field: str) -> Column:
        return size(F.filter("found", lambda card: card[field].isNull())).alias(field)

    fetches = (
        _successful_fetches(pages)
        .withColumn("found", parse_records(col("html"), layout))
        .select(
            *FETCH_KEY,
            "fetch_date",
            size("found").alias("cards"),
            *map(count_missing, layout.fields)
        )
        .distinct()
    )
    daily_counts = (
        with_list_labels(fetches, lists, "store")
        .groupBy("store", "fetch_date")
        .agg(*(F.sum(name).alias(name) for name in ("cards", *layout.fields)))
        .filter("cards > 0")
        .unpivot(
            ["store", "fetch_date", "cards"], list(layout.fields), "field", "missing"
        )
    )

    # Compare the rates as fractions, since floating-point error could hide an increase of exactly `min_increase`.
    date_window = Window.partitionBy("store", "field").orderBy("fetch_date")
    cards = col("cards").cast("decimal(18)")
    missing = col("missing").cast("decimal(18)")
    previous_cards = lag(cards).over(date_window)
    previous_missing = lag(missing).over(date_window)
    scaled_increase = missing * previous_cards - previous_missing * cards
    has_drifted = (
        scaled_increase * min_increase.denominator
        >= cards * previous_cards * min_increase.numerator
    )
    null_rate = col("missing") / col("cards")
    return daily_counts.select(
        "store",
        "fetch_date",
        "field",
        "cards",
        "missing",
        null_rate.alias("missing_share"),
        lag(null_rate).over(date_window).alias("previous_share"),
        coalesce(has_drifted, lit(False)).alias("drifted"),
    )


def count_tag_classes(pages: DataFrame, lists: DataFrame) -> DataFrame:
    """Count each HTML tag and class pair per shop, with its first-seen and last-seen dates."""
    class_counts = (
        _successful_fetches(pages)
        .select(*FETCH_KEY, "fetch_date", inline(count_classes(col("html"))))
        .distinct()
    )
    return (
        with_list_labels(class_counts, lists, "store")
        .groupBy("store", "tag", "class_token")
        .agg(
            F.sum("elements").alias("elements"),
            count("*").alias("fetches"),
            F.min("fetch_date").alias("first_date"),
            F.max("fetch_date").alias("last_date"),
        )
    )


def _successful_fetches(pages: DataFrame) -> DataFrame:
    successful_pages = pages.filter(is_success(col("status")))
    return prepare_for_parsing(
        successful_pages.select(
            *FETCH_KEY, col("fetched_at").cast("date").alias("fetch_date"), "html"
        )
    )
