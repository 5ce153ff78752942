"""Audit stored snapshots for row integrity, referential integrity, missed runs and stale content."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    greatest,
    lag,
    least,
    lit,
    lower,
    replace,
    struct,
    substring,
    when,
    xxhash64,
)

from shelfwatch.functions.keys import member_key
from shelfwatch.operators.cards import count_cards
from shelfwatch.operators.charts import window_by_date
from shelfwatch.operators.ordered import with_previous, with_running_total
from shelfwatch.operators.star import NAME_KINDS, books, shown_key
from shelfwatch.runtime import checkpoint_to_storage
from shelfwatch.schemas import CHART_KEY, SNAPSHOT_KEY

_RUN_HOUR_PREFIX_LENGTH = len("yyyyMMdd_HH")


class KeyCollisionError(ValueError):
    """Raised when two distinct names in a dimension have the same surrogate key."""


def snapshot_integrity(silver: DataFrame) -> DataFrame:
    """Audit each snapshot for duplicate rows, missing ranks, conflicting products and date mismatches."""
    is_date_mismatch = replace(
        col("fecha_ingesta").cast("string"), lit("-")
    ) != substring("run_id", 1, 8)
    card_counts = count_cards(
        silver, SNAPSHOT_KEY, ranked=col("ranking") > 0, off_date_cards=is_date_mismatch
    )
    product_attributes = struct("titulo", "autor", "editorial")
    product_stats = silver.groupBy(*SNAPSHOT_KEY, "id_producto").agg(
        count("*").alias("stored_rows"),
        F.max("ranking").alias("last"),
        (F.min(product_attributes) != F.max(product_attributes)).alias("conflicts"),
    )
    snapshot_stats = product_stats.groupBy(SNAPSHOT_KEY).agg(
        F.sum("stored_rows").alias("stored_rows"),
        count("*").alias("products"),
        greatest(F.max("last"), lit(0)).alias("positions"),
        count_if("conflicts").alias("conflicting_products"),
    )
    missing_ranks = (col("positions") - col("ranked")).alias("missing_ranks")
    return snapshot_stats.join(card_counts, SNAPSHOT_KEY).select(
        *SNAPSHOT_KEY,
        "stored_rows",
        "cards",
        "products",
        missing_ranks,
        "conflicting_products",
        "off_date_cards",
    )


def require_distinct_keys(members: DataFrame) -> None:
    """Raise `KeyCollisionError` if two rows share (`kind`, `key`). Rows must be unique on (`kind`, `name_key`)."""
    key_counts = members.groupBy("kind", "key").agg(
        count("*").alias("names"), F.max("name_key").alias("name")
    )
    if collision := key_counts.filter("names > 1").first():
        raise KeyCollisionError(
            f"{collision.name!r} shares the {collision.kind} key {collision.key} with another name."
        )


def star_integrity(silver: DataFrame) -> DataFrame:
    """Count orphaned books and unreferenced dimension members per snapshot. Raise on a key collision."""
    raw_names = (
        silver.select(*NAME_KINDS)
        .distinct()
        .unpivot([], list(NAME_KINDS), "kind", "name")
    )
    name_keys = raw_names.select("kind", lower("name").alias("name_key")).distinct()
    require_distinct_keys(name_keys.withColumn("key", member_key(col("name_key"))))

    authors = _count_member_usage(silver, "autor").toDF(
        *SNAPSHOT_KEY, "books", "books_without_autor", "unused_authors"
    )
    publishers = _count_member_usage(silver, "editorial").drop("books")
    return authors.join(
        publishers.toDF(*SNAPSHOT_KEY, "books_without_editorial", "unused_publishers"),
        SNAPSHOT_KEY,
    ).select(
        *SNAPSHOT_KEY,
        "books",
        "books_without_autor",
        "books_without_editorial",
        "unused_authors",
        "unused_publishers",
    )


def _count_member_usage(silver: DataFrame, dimension: str) -> DataFrame:
    """Count total books, orphaned books and unreferenced members per snapshot for one dimension."""
    member_keys = silver.select(
        *SNAPSHOT_KEY, shown_key(dimension).alias("key"), lit(False).alias("is_book")
    )
    key_usage = (
        member_keys.union(
            books(silver).select(*SNAPSHOT_KEY, f"id_{dimension}", lit(True))
        )
        .groupBy(*SNAPSHOT_KEY, "key")
        .agg(
            count_if("is_book").alias("books"),
            bool_or(~col("is_book")).alias("is_member"),
        )
    )
    is_matched = col("key").isNotNull() & col("is_member") & (col("books") > 0)
    return key_usage.groupBy(SNAPSHOT_KEY).agg(
        F.sum("books").alias("books"),
        F.sum(when(is_matched, 0).otherwise(col("books"))).alias("books_without"),
        count_if(col("is_member") & ~is_matched).alias("unused"),
    )


def missed_runs(lists: DataFrame, silver: DataFrame) -> DataFrame:
    """Find gaps within Silver's date range during which a list was active but has no rows."""
    min_date, max_date = (
        silver.agg(agg_func("fecha_ingesta")).scalar() for agg_func in (F.min, F.max)
    )
    active_ranges = lists.filter(max_date.isNotNull()).select(
        "list_id",
        greatest("active_from", min_date).alias("first"),
        least("active_to", max_date).alias("last"),
    )
    ingested_dates = active_ranges.join(
        silver.select(CHART_KEY).distinct(), "list_id"
    ).filter("fecha_ingesta BETWEEN first AND last")
    # Add a sentinel date one day past the active range so that trailing gaps are detected.
    boundaries = ingested_dates.unionByName(
        active_ranges.withColumn("fecha_ingesta", date_add("last", 1))
    )
    gap_start = coalesce(
        date_add(lag("fecha_ingesta").over(window_by_date("list_id")), 1), "first"
    )
    return boundaries.select(
        "list_id",
        gap_start.alias("gap_start"),
        date_sub("fecha_ingesta", 1).alias("gap_end"),
        datediff("fecha_ingesta", gap_start).alias("missed_days"),
    ).filter("missed_days > 0")


def stale_series(silver: DataFrame) -> DataFrame:
    """Find each list's series of consecutive snapshots with identical products, ranks and prices.

    The minimum and maximum card hashes form a fingerprint that duplicate rows do not affect. Only
    snapshots that match the previous fingerprint are compared card by card. The number of runs per
    list is unbounded, so runs are sorted in hourly buckets.
    """
    content_cols = ["ranking", "id_producto", "precio_final"]
    hour_bucket = substring("run_id", 1, _RUN_HOUR_PREFIX_LENGTH)
    content_hash = xxhash64(*content_cols)
    fingerprints = checkpoint_to_storage(
        silver.groupBy(SNAPSHOT_KEY).agg(
            F.min(content_hash).alias("low"), F.max(content_hash).alias("high")
        )
    )

    paired_run_ids = explode(array("previous.run_id", "run_id")).alias("side")
    candidates = checkpoint_to_storage(
        with_previous(
            fingerprints, ["list_id"], struct("run_id", "low", "high"), hour_bucket
        )
        .filter("low = previous.low AND high = previous.high")
        .select(*SNAPSHOT_KEY, col("previous.run_id").alias("repeated"), paired_run_ids)
    )
    is_current_run = col("side") == col("run_id")
    duplicate_snapshots = checkpoint_to_storage(
        silver.withColumnRenamed("run_id", "side")
        .join(candidates, ["list_id", "side"])
        .groupBy(*SNAPSHOT_KEY, "repeated", *content_cols)
        .agg((bool_or(is_current_run) & bool_or(~is_current_run)).alias("in_both"))
        .groupBy(*SNAPSHOT_KEY, "repeated")
        .agg(bool_and("in_both").alias("is_equal"), count("*").alias("cards"))
        .filter("is_equal")
    )

    lagged_duplicates = with_previous(
        duplicate_snapshots, ["list_id"], col("run_id"), hour_bucket
    )
    series_start_flag = (~col("repeated").eqNullSafe(col("previous"))).cast("long")
    return (
        with_running_total(
            lagged_duplicates,
            ["list_id"],
            col("run_id"),
            hour_bucket,
            series_start_flag,
        )
        .groupBy("list_id", (col("before") + series_start_flag).alias("series"))
        .agg(
            F.min("repeated").alias("first_run_id"),
            F.max("run_id").alias("last_run_id"),
            (count("*") + 1).alias("snapshots"),
            F.max("cards").alias("cards"),
        )
        .drop("series")
    )
