"""Check jobs on a lake with existing runs: run requests, reprocessing and the Gold staleness audit."""

import pytest

from shelfwatch.operators.gates import RejectedInputError
from shelfwatch.operators.star import join_star
from shelfwatch.plans.layers import load_bronze, load_silver, run_gold, run_silver
from shelfwatch.plans.requests import process_requests
from shelfwatch.plans.rework import rework_runs
from shelfwatch.quality.staleness import gold_staleness
from shelfwatch.schemas import BRONZE, GOLD, PAGE_SNAPSHOTS, RUN_REQUESTS, SILVER
from tests.builders import (
    DAY_FOLDER,
    LATER_RUN,
    NEXT_DAY_FOLDER,
    NEXT_DAY_RUN,
    RUN,
    bronze_card,
    parquet_file_mtimes,
    make_dataframe,
    request,
    silver_card,
)
from tests.compare import rows


def test_request_reads_only_its_date_partition(spark, lake):
    cards = [
        bronze_card(list_id=list_id, run_id=run_id, precio_final=price)
        for list_id, price in [(1, "990"), (2, "Agotado")]
        for run_id in (RUN, NEXT_DAY_RUN)
    ]
    bronze = make_dataframe(spark, BRONZE, cards)
    run_silver(bronze, lake)
    inputs = {
        "bronze": make_dataframe(spark, PAGE_SNAPSHOTS, []),
        "silver": bronze,
        "gold": make_dataframe(spark, SILVER, []),
    }

    outcomes_df = process_requests(
        make_dataframe(spark, RUN_REQUESTS, [request(1, "silver")]), inputs, lake
    )

    assert rows(outcomes_df, "outcome", "rows_written") == [("done", 1)]
    assert [DAY_FOLDER in path for path in outcomes_df.inputFiles()] == [True, True]


def test_rework_records_all_outcomes_and_preserves_bronze_and_other_snapshots(
    spark, lake, tmp_path
):
    cards = [
        bronze_card(1, "A"),
        bronze_card(1, "B", run_id=LATER_RUN),
        bronze_card(list_id=2, precio_final=""),
    ]
    load_bronze(make_dataframe(spark, BRONZE, cards), lake)
    load_silver(
        make_dataframe(
            spark, SILVER, [silver_card(1, "other", list_id=9, run_id=NEXT_DAY_RUN)]
        ),
        lake,
    )
    # Put a deliberately corrupt file in an unrequested date partition to verify that it is never read.
    corrupt_file = tmp_path / "lake/bronze/year=2020/month=01/day=01/part-0.parquet"
    corrupt_file.parent.mkdir(parents=True)
    corrupt_file.write_text("not Parquet")
    request_rows = [(1, 1, RUN), (2, 1, LATER_RUN), (3, 1, None), (4, 2, RUN)]
    requests = spark.createDataFrame(
        [*((*row, NEXT_DAY_RUN) for row in request_rows), (5, 1, RUN, "soon")],
        "request_id long, list_id long, source_run_id string, run_id string",
    )
    bronze_mtimes = parquet_file_mtimes(lake.bronze.path)

    assert rework_runs(requests, lake)["silver"].folders == [
        f"{lake.silver.path}/{NEXT_DAY_FOLDER}"
    ]
    with pytest.raises(RejectedInputError, match="Refused requests: 3"):
        rework_runs(requests, lake, strict=True)

    assert parquet_file_mtimes(lake.bronze.path) == bronze_mtimes
    assert rows(lake.silver.read(), "id_producto") == [("B",), ("other",)]
    assert rows(join_star(lake.star()), "run_id", "id_libro") == [(NEXT_DAY_RUN, "B")]
    assert rows(lake.reworks.read(), "request_id", "outcome", "reason") == [
        (1, "superseded", None),
        (2, "done", None),
        (3, "refused", "source_not_stored"),
        (4, "refused", "no_digits"),
        (5, "refused", "bad_time"),
    ]


def test_audit_detects_stale_missing_and_orphaned_gold(spark, lake):
    run_gold(
        make_dataframe(spark, SILVER, [silver_card(list_id=1), silver_card(list_id=3)]),
        lake,
    )
    load_silver(
        make_dataframe(
            spark,
            SILVER,
            [silver_card(list_id=1, titulo="Otro"), silver_card(list_id=2)],
        ),
        lake,
    )
    mtimes_before = parquet_file_mtimes(lake.folder.path)

    actual = {row[:2]: row[2:] for row in rows(gold_staleness(lake).drop("run_id"))}

    expected_by_list = {
        1: ("current", 1, 1, 0, 0),
        2: ("missing", 1, 0, 1, 0),
        3: ("stale", 0, 1, 0, 1),
    }
    expected = {
        (list_id, table): counts
        for list_id, counts in expected_by_list.items()
        for table in GOLD
    }
    assert actual == expected | {(1, "dim_libro"): ("stale", 1, 1, 1, 1)}
    assert parquet_file_mtimes(lake.folder.path) == mtimes_before
