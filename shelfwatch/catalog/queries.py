"""Queries that build the catalogue tables on shared storage from an input directory and return them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfwatch.catalog import books
from shelfwatch.catalog.names import NameDimensions
from shelfwatch.runtime import new_folder_path
from shelfwatch.sources.tables import read_table, read_tables


def conformed_name_dimensions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the conformed author and publisher dimensions after loading the history, then the latest day."""
    silver = read_table(spark, data_dir, "silver_cards")
    is_latest_date = col("fecha_ingesta") == lit(
        silver.agg(F.max("fecha_ingesta")).first()[0]
    )
    dimensions = NameDimensions(spark, new_folder_path(spark, "names"))
    dimensions.merge(silver.filter(~is_latest_date))
    dimensions.merge(silver.filter(is_latest_date))
    return dimensions.read()


def book_master_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the manually maintained catalogue after upserting the books from Silver."""
    master, silver = read_tables(spark, data_dir, "book_master", "silver_cards")
    table = books.open_catalogue(spark, new_folder_path(spark, "catalogue"), master)
    books.upsert_catalogue(table, silver)
    return table.read()


def book_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the SCD Type 2 history of each product's title, author and publisher."""
    silver = read_table(spark, data_dir, "silver_cards")
    return books.publish_book_versions(
        silver, new_folder_path(spark, "book-versions")
    ).read()


def reload_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the books inserted, deleted or updated in each reloaded snapshot."""
    return books.diff_reloaded_snapshots(
        *read_tables(spark, data_dir, "silver_cards", "silver_reloads")
    )
