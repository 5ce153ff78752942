"""Data quality monitors and audits that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.quality import pages, parsing, prices, snapshots
from shelfwatch.sources.tables import read_table, read_tables


def fetch_health_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count snapshots per store and day that succeeded on the first attempt, succeeded on retry or failed."""
    return pages.fetch_health(
        *read_tables(spark, data_dir, "page_snapshots", "ranking_lists")
    )


def layout_drift_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the missing rate of each card field per store and day, and flag spikes."""
    return pages.layout_drift(
        *read_tables(spark, data_dir, "page_snapshots", "ranking_lists")
    )


def markup_class_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each store's HTML tags and classes with their first and last seen dates."""
    return pages.count_tag_classes(
        *read_tables(spark, data_dir, "page_snapshots", "ranking_lists")
    )


def silver_default_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily rate at which each Silver field fell back to its default."""
    return parsing.default_rates(read_table(spark, data_dir, "silver_cards"))


def unrecognised_metadata_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """List metadata segments that are missing from the vocabularies."""
    return parsing.unrecognised_terms(read_table(spark, data_dir, "bronze_cards"))


def discount_mismatch_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards whose stated discount is inconsistent with their original and sale prices."""
    return prices.discount_mismatches(read_table(spark, data_dir, "silver_cards"))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cards whose sale price is an outlier for the product."""
    return prices.find_price_outliers(read_table(spark, data_dir, "silver_cards"))


def snapshot_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each Silver snapshot for duplicate rows, missing ranks, conflicting cards and date mismatches."""
    return snapshots.snapshot_integrity(read_table(spark, data_dir, "silver_cards"))


def star_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each snapshot for books with missing foreign keys and unreferenced dimension members."""
    return snapshots.star_integrity(read_table(spark, data_dir, "silver_cards"))


def missed_run_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges in which a list's daily run produced no Silver rows."""
    return snapshots.missed_runs(
        *read_tables(spark, data_dir, "ranking_lists", "silver_cards")
    )


def stale_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find series of consecutive snapshots in which a store served the same cached page."""
    return snapshots.stale_series(read_table(spark, data_dir, "silver_cards"))
