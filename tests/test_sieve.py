"""Check that filtering by a large key set is exact and shuffles few rows."""

import pytest
from pyspark.sql.functions import col, lit, nullif

from shelfwatch.operators.sieve import KeyFilter
from shelfwatch.plans.layers import run_gold
from shelfwatch.plans.requests import filter_requested_input
from shelfwatch.schemas import RUN_REQUESTS, SILVER
from tests.builders import make_dataframe, request, silver_card
from tests.compare import rows
from tests.costs import only_hinted_broadcasts, count_shuffled_rows
from tests.test_shuffles import CARD_COUNT, generate_distinct_cards


@pytest.mark.parametrize("words", [1, 4, 2**19])
def test_key_filter_is_exact_regardless_of_bitmap_saturation(spark, words):
    df = spark.range(600).select(
        "id", nullif(col("id") % 300, lit(0)).cast("int").alias("key")
    )
    # The filter keys include duplicates, nulls and unmatched values, and have a wider type than the input key column.
    keys_df = spark.range(0, 900, 3).select(
        nullif(col("id") % 450, lit(0)).alias("key")
    )
    key_filter = KeyFilter(df, keys_df, words=words)
    unmatched_df = key_filter.surely_unlisted(df).union(
        key_filter.undecided(df, "left_anti")
    )
    assert sorted(row.id for row in key_filter.listed(df).collect()) == list(
        range(0, 600, 3)
    )
    assert sorted(row.id for row in unmatched_df.collect()) == [
        i for i in range(600) if i % 3
    ]


def test_request_with_null_run_id_matches_no_cards(spark):
    silver = make_dataframe(
        spark, SILVER, [silver_card(1, "A", run_id=None), silver_card(1, "B")]
    )
    requests = make_dataframe(
        spark,
        RUN_REQUESTS,
        [request(1, "gold", run_id=None), request(2, "gold"), request(3, "gold")],
    )
    assert rows(filter_requested_input(requests, "gold", silver), "id_producto") == [
        ("B",)
    ]


def test_request_filter_adds_no_card_shuffle_when_requests_cannot_be_broadcast(
    spark, lake
):
    silver = generate_distinct_cards(make_dataframe(spark, SILVER, [silver_card()]))
    requests = make_dataframe(
        spark, RUN_REQUESTS, [request(i, "gold", list_id=i) for i in range(0, 40, 2)]
    )
    with only_hinted_broadcasts(spark):
        shuffled_rows = count_shuffled_rows(
            spark,
            lambda: run_gold(filter_requested_input(requests, "gold", silver), lake),
        )
    # Half of the cards are shuffled, once each for the four tables and the author and publisher lookups.
    assert shuffled_rows < 6.5 * CARD_COUNT / 2
    assert [table.count() for table in lake.star().values()] == [CARD_COUNT / 2] * 4
