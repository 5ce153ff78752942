"""Entry points that run the matching jobs on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.matching import books, names
from shelfwatch.sources.tables import read_table


def name_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the spelling variants of each author or publisher, with the preferred spelling."""
    return names.find_spelling_variants(read_table(spark, data_dir, "silver_cards"))


def author_alias_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group author names that appeared on the same products under one canonical name."""
    return names.cluster_author_aliases(read_table(spark, data_dir, "silver_cards"))


def work_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each product to the work it is an edition of."""
    return books.cluster_works(read_table(spark, data_dir, "silver_cards"))


def near_duplicate_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of near-duplicate titles as candidates for merging book records."""
    return books.find_similar_titles(read_table(spark, data_dir, "silver_cards"))


def similar_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of lists that contain largely the same books."""
    return books.find_overlapping_lists(read_table(spark, data_dir, "silver_cards"))


def co_charting_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each book, return the five books that most often appear in the same chart."""
    return books.find_co_charting_books(read_table(spark, data_dir, "silver_cards"))
