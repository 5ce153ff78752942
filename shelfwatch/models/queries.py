"""Entry points that train and apply the models on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.models import authors, careers, products, selectors, tomorrow
from shelfwatch.sources.tables import read_table, read_tables


def price_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the price of each newly listed book from its publisher, format and discount."""
    return products.predict_new_product_prices(
        read_table(spark, data_dir, "silver_cards")
    )


def binding_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the binding of newly listed books and of books whose metadata lacks one."""
    return products.impute_bindings(read_table(spark, data_dir, "silver_cards"))


def chart_exit_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each listed book's probability of leaving the chart by the next day, for the last seven days."""
    return tomorrow.predict_exit_probabilities(
        read_table(spark, data_dir, "silver_cards")
    )


def next_day_rank_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each listed book's ranking for the last seven days and for tomorrow."""
    return tomorrow.forecast_rankings(read_table(spark, data_dir, "silver_cards"))


def author_match_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recently queued pair of names refers to the same person."""
    return authors.predict_match_probabilities(
        read_table(spark, data_dir, "author_pairs")
    )


def chart_career_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each book a chart history cluster, from 0 (shortest chart lifetime) to 4 (longest)."""
    return careers.cluster_chart_histories(read_table(spark, data_dir, "silver_cards"))


def selector_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the Bronze cards recovered from redesigned pages, with the selectors used to extract them."""
    return selectors.repair_snapshots(
        *read_tables(spark, data_dir, "page_snapshots", "bronze_cards")
    ).cards


def learned_selectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the selectors learned from each shop's failing pages, with their match counts and agreement rates."""
    return selectors.repair_snapshots(
        *read_tables(spark, data_dir, "page_snapshots", "bronze_cards")
    ).selectors
