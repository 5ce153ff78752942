"""Check that adding source run IDs to reprocessed runs does not reshuffle the joined star schema."""

from datetime import datetime

from shelfwatch.plans.queries import stored_run_rework
from tests.builders import NEXT_DAY_RUN, RUN, bronze_card, request, write_tables
from tests.compare import rows
from tests.costs import only_hinted_broadcasts, count_shuffled_rows

CARD_COUNT = 200


def test_source_run_join_reuses_star_partitioning(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        bronze_cards=[bronze_card(i + 1, f"P{i}") for i in range(CARD_COUNT)],
        run_requests=[request(1, "silver", requested_at=datetime(2026, 3, 8))],
    )
    with only_hinted_broadcasts(spark):
        reprocessed_df = stored_run_rework(spark, data_dir)
        # One fact row and one book row per card, plus one row each for the author, publisher and source run.
        assert count_shuffled_rows(spark, reprocessed_df.collect) == 2 * CARD_COUNT + 3
    assert (
        rows(reprocessed_df, "run_id", "source_run_id")
        == [(NEXT_DAY_RUN, RUN)] * CARD_COUNT
    )
