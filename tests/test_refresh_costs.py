"""Check that reprocessing a snapshot does not shuffle other snapshots in the same date partition."""

import pytest
from pyspark.sql.functions import col, when

from shelfwatch.plans.layers import load_silver, run_gold
from shelfwatch.schemas import SILVER
from shelfwatch.sources import partitioned
from tests.builders import NEXT_DAY_RUN, RUN, make_dataframe, silver_card
from tests.compare import rows
from tests.costs import only_hinted_broadcasts, count_shuffled_rows
from tests.test_shuffles import CARD_COUNT, generate_distinct_cards


@pytest.fixture
def silver(spark):
    run_id = when(col("list_id") % 2 == 1, RUN).otherwise(NEXT_DAY_RUN)
    return generate_distinct_cards(
        make_dataframe(spark, SILVER, [silver_card()])
    ).withColumn("run_id", run_id)


@pytest.fixture
def redone(spark):
    return make_dataframe(
        spark,
        SILVER,
        [silver_card(1, "new"), silver_card(1, "new", list_id=2, run_id=NEXT_DAY_RUN)],
    )


def test_refresh_copies_unchanged_snapshots_without_shuffle(
    spark, lake, silver, redone
):
    run_gold(silver, lake)
    with only_hinted_broadcasts(spark):
        assert (
            count_shuffled_rows(spark, lambda: run_gold(redone, lake)) < CARD_COUNT / 2
        )
    assert [table.count() for table in lake.star().values()] == [
        CARD_COUNT - 200 + 2
    ] * 4


def test_refresh_with_multiple_scans_keeps_each_row_exactly_once(
    lake, silver, redone, monkeypatch
):
    monkeypatch.setattr(partitioned, "_STORED_BYTES_PER_SORT", 1)
    load_silver(silver, lake)
    load_silver(redone, lake)
    assert rows(lake.silver.read(), *SILVER.names) == rows(
        silver.filter("list_id NOT IN (1, 2)").union(redone)
    )
