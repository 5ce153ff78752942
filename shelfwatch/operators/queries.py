"""Extraction, validation and Gold queries that run on a directory of input tables without writing to a data lake."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfwatch.operators import gates, star
from shelfwatch.operators.extract import CARD_LAYOUT, LIST_ITEM_LAYOUT, extract_records
from shelfwatch.schemas import FETCH_KEY
from shelfwatch.sources.tables import read_table


def html_card_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the ranked cards from every fetch, without validation."""
    return extract_records(
        read_table(spark, data_dir, "page_snapshots"), FETCH_KEY, CARD_LAYOUT
    ).distinct()


def html_list_item_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract list items and their links from generic web pages."""
    return extract_records(
        read_table(spark, data_dir, "pages"), ["page_id"], LIST_ITEM_LAYOUT
    )


def page_gate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every violation that excludes a fetch from Bronze, down to the card and field."""
    validated_fetches = gates.validate_fetches(
        read_table(spark, data_dir, "page_snapshots")
    )
    return gates.fetch_violations(validated_fetches).drop("url")


def parse_gate_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unparseable Bronze values that exclude their snapshot from Silver."""
    return gates.parse_violations(read_table(spark, data_dir, "bronze_cards"))


def gold_dim_editorial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the publisher dimension for each snapshot."""
    return star.build_name_dimension(
        read_table(spark, data_dir, "silver_cards"), "editorial"
    )


def gold_dim_autor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the author dimension for each snapshot."""
    return star.build_name_dimension(
        read_table(spark, data_dir, "silver_cards"), "autor"
    )


def gold_dim_libro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the book dimension for each snapshot, flagging whether each foreign key lookup matched."""
    books = star.build_book_dimension(read_table(spark, data_dir, "silver_cards"))
    return books.withColumns(
        {f"has_{kind}": col(f"id_{kind}").isNotNull() for kind in star.NAME_KINDS}
    )


def gold_fact_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ranking fact table for each snapshot."""
    return star.build_ranking_fact(read_table(spark, data_dir, "silver_cards"))
