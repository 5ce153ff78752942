"""Report queries that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from shelfwatch.reports import leaders, movement, pricing, summaries
from shelfwatch.reports.chart_fact import publish_chart_fact
from shelfwatch.runtime import new_folder_path
from shelfwatch.sources.tables import read_table, read_tables


def daily_chart_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the date-partitioned fact table: one ranking per list and day, with prices and formats."""
    silver, lists = read_tables(spark, data_dir, "silver_cards", "ranking_lists")
    return publish_chart_fact(silver, lists, new_folder_path(spark, "chart-fact"))


def daily_rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily rank changes, new entries, re-entries and exits."""
    return movement.rank_movement(read_table(spark, data_dir, "silver_cards"))


def chart_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each book's streaks of consecutive chart appearances per list."""
    return movement.streaks(read_table(spark, data_dir, "silver_cards"))


def book_chart_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each book's chart history across all lists."""
    return movement.chart_lifetimes(read_table(spark, data_dir, "silver_cards"))


def debut_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for cohorts of books grouped by the week they first charted."""
    return movement.cohort_retention(read_table(spark, data_dir, "silver_cards"))


def weekly_bestsellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 books per category and week."""
    return leaders.weekly_top(
        *read_tables(spark, data_dir, "silver_cards", "ranking_lists")
    )


def trending_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each day's top 20 books by increase in points over the last 7 days versus the previous 7."""
    return leaders.trending(read_table(spark, data_dir, "silver_cards"))


def publisher_share_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute publisher shares and market concentration per category and month."""
    return leaders.publisher_shares(
        *read_tables(spark, data_dir, "silver_cards", "ranking_lists")
    )


def author_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all authors by total points across all lists."""
    return leaders.author_ranking(read_table(spark, data_dir, "silver_cards"))


def book_strength_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score books across lists using PageRank on their relative chart positions."""
    return leaders.book_strength(read_table(spark, data_dir, "silver_cards"))


def price_change_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price changes per book and list, flagging new 30-day lows."""
    return pricing.price_changes(read_table(spark, data_dir, "silver_cards"))


def price_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate prices and discounts by store, binding and condition, with all subtotals."""
    return pricing.price_summary(
        *read_tables(spark, data_dir, "silver_cards", "ranking_lists")
    )


def discount_rank_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise day-over-day rank gains by category and discount change band."""
    return pricing.discount_effect(
        *read_tables(spark, data_dir, "silver_cards", "ranking_lists")
    )


def store_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the price gap between stores and the cheapest store for each book and day."""
    return pricing.price_gaps(
        *read_tables(spark, data_dir, "silver_cards", "ranking_lists")
    )


def shop_price_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a daily like-for-like price index for each store."""
    return pricing.price_index(
        *read_tables(spark, data_dir, "silver_cards", "ranking_lists")
    )


def approx_distinct_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each store's distinct book and author counts per day, per month and overall."""
    sketches = summaries.DistinctCountSketches(
        spark, new_folder_path(spark, "distinct-counts")
    )
    sketches.store_days(*read_tables(spark, data_dir, "silver_cards", "ranking_lists"))
    return sketches.estimates()


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile sale price for each publisher."""
    return summaries.price_quantiles(read_table(spark, data_dir, "silver_cards"))


def approx_frequent_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find authors and publishers that appear on at least 0.5% of all cards."""
    return summaries.frequent_names(read_table(spark, data_dir, "silver_cards"))
