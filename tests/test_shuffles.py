"""Check how many rows each job shuffles."""

import pytest
from pyspark.sql.functions import broadcast, col, expr

from shelfwatch.operators.star import join_star
from shelfwatch.plans.layers import load_bronze, load_silver, run_gold
from shelfwatch.quality.staleness import gold_staleness
from shelfwatch.schemas import BRONZE, SILVER
from tests.builders import bronze_card, make_dataframe, silver_card
from tests.compare import rows
from tests.costs import count_shuffled_rows

CARD_COUNT = 4000


def generate_distinct_cards(template_df):
    """Expand one template card into lists of 100 cards, each card with a unique product, author and publisher."""
    unique_value = col("id").cast("string")
    overrides = {"list_id": expr("id DIV 100"), "ranking": col("id") % 100 + 1}
    overrides |= dict.fromkeys(["id_producto", "autor", "editorial"], unique_value)
    return (
        template_df.sparkSession.range(CARD_COUNT)
        .crossJoin(broadcast(template_df))
        .withColumns(overrides)
        .select(template_df.columns)
    )


@pytest.fixture
def silver(spark):
    return generate_distinct_cards(make_dataframe(spark, SILVER, [silver_card()]))


def test_audit_compares_rows_without_extra_shuffle(spark, lake, silver):
    run_gold(silver, lake)
    load_silver(silver, lake)
    audit = gold_staleness(lake)
    # One shuffle each for the four expected tables, the four stored tables, and the author and publisher lookups.
    assert count_shuffled_rows(spark, audit.collect) < 10.5 * CARD_COUNT
    assert rows(audit.select("state", "stored_rows").distinct()) == [("current", 100)]


def test_gold_is_written_without_extra_shuffle(spark, lake, silver):
    # One shuffle each for the four tables and the author and publisher lookups.
    assert count_shuffled_rows(spark, lambda: run_gold(silver, lake)) < 6.5 * CARD_COUNT
    assert [table.count() for table in lake.star().values()] == [CARD_COUNT] * 4


def test_star_join_shuffles_each_table_once(spark, lake, silver):
    run_gold(silver, lake)
    assert count_shuffled_rows(spark, join_star(lake.star()).collect) == 4 * CARD_COUNT


def test_silver_load_shuffles_each_card_once(spark, lake, silver):
    assert (
        count_shuffled_rows(spark, lambda: load_silver(silver, lake)) < 1.5 * CARD_COUNT
    )
    assert lake.silver.read().count() == CARD_COUNT


def test_bronze_load_shuffles_each_card_once(spark, lake):
    bronze = generate_distinct_cards(make_dataframe(spark, BRONZE, [bronze_card()]))
    assert (
        count_shuffled_rows(spark, lambda: load_bronze(bronze, lake)) < 1.5 * CARD_COUNT
    )
    assert lake.bronze.read().count() == CARD_COUNT
