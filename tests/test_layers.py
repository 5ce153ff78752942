"""Tests for how the Bronze, Silver and Gold jobs write, overwrite and reject snapshots."""

from datetime import date

import pyarrow.parquet as pq
import pytest

from shelfwatch.operators.gates import MissingRunsError
from shelfwatch.plans.layers import load_silver, run_bronze, run_gold, run_silver
from shelfwatch.schemas import BRONZE, PAGE_SNAPSHOTS, SILVER
from shelfwatch.sources.lake import Lake
from tests.builders import (
    DAY_FOLDER,
    LATER_RUN,
    NEXT_DAY_FOLDER,
    NEXT_DAY_RUN,
    RUN,
    bronze_card,
    card_html,
    parquet_file_mtimes,
    make_dataframe,
    page,
    silver_card,
)
from tests.compare import rows


def test_bronze_writes_zstd_to_run_date_partition_and_records_rejections(spark, lake):
    pages = [
        page("A", "B"),
        page("C", attempt=2, status=503),
        page(
            run_id=NEXT_DAY_RUN,
            html=card_html() + card_html().replace("nombre", "other"),
        ),
        page("D", run_id="yesterday"),
    ]
    for _ in range(2):
        result = run_bronze(make_dataframe(spark, PAGE_SNAPSHOTS, pages * 2), lake)

    assert result.folders == [f"{lake.folder.path}/bronze/{DAY_FOLDER}"]
    [file] = parquet_file_mtimes(result.path)
    assert pq.ParquetFile(file).metadata.row_group(0).column(0).compression == "ZSTD"
    assert rows(lake.bronze.read(), "ranking", "id_producto", "month") == [
        (1, "A", "03"),
        (2, "B", "03"),
    ]
    assert rows(
        lake.rejections(), "stage", "run_id", "attempt", "reason", "ranking", "field"
    ) == [
        ("bronze", RUN, 2, "http_status", 0, "status"),
        ("bronze", NEXT_DAY_RUN, 1, "required_field", 2, "titulo"),
        ("bronze", "yesterday", 1, "run_id", 0, "run_id"),
    ]


def test_only_valid_equal_or_higher_attempt_overwrites_snapshot(spark, lake):
    run_bronze(
        make_dataframe(
            spark,
            PAGE_SNAPSHOTS,
            [page("old", "older", list_id=n, attempt=2) for n in (1, 2, 3)],
        ),
        lake,
    )
    new_pages = [
        page("new", list_id=1, attempt=3),
        page("new", list_id=2, attempt=1),
        page(list_id=3, attempt=3),
    ]
    run_bronze(make_dataframe(spark, PAGE_SNAPSHOTS, new_pages), lake)
    stored_rows = rows(lake.bronze.read(), "list_id", "id_producto")
    assert stored_rows == [
        (1, "new"),
        (2, "old"),
        (2, "older"),
        (3, "old"),
        (3, "older"),
    ]


def test_reload_overwrites_its_snapshot_and_preserves_other_partitions(spark, lake):
    initial_cards = [
        silver_card(1, "A"),
        silver_card(2, "B"),
        silver_card(list_id=2),
        silver_card(run_id=NEXT_DAY_RUN),
    ]
    load_silver(make_dataframe(spark, SILVER, initial_cards), lake)
    next_day_mtimes = parquet_file_mtimes(f"{lake.silver.path}/{NEXT_DAY_FOLDER}")

    reloaded_cards = [
        silver_card(1, "C"),
        silver_card(1, "D", run_id=LATER_RUN, fecha_ingesta=date(2020, 1, 1)),
    ]
    load_silver(make_dataframe(spark, SILVER, reloaded_cards * 2), lake)

    assert (
        next_day_mtimes
        and parquet_file_mtimes(f"{lake.silver.path}/{NEXT_DAY_FOLDER}")
        == next_day_mtimes
    )
    assert rows(lake.silver.read(), "list_id", "run_id", "id_producto", "day") == [
        (1, RUN, "C", "07"),
        (1, LATER_RUN, "D", "07"),
        (1, NEXT_DAY_RUN, "P1", "08"),
        (2, RUN, "P1", "07"),
    ]


def test_unparseable_snapshot_is_removed_from_silver_until_fixed(spark, lake):
    valid_snapshot = [bronze_card(1), bronze_card(2)]
    invalid_snapshot = [bronze_card(1), bronze_card(2, precio_final="Agotado")]
    run_silver(make_dataframe(spark, BRONZE, valid_snapshot), lake)
    run_silver(make_dataframe(spark, BRONZE, invalid_snapshot), lake)
    assert rows(lake.silver.read()) == []
    assert rows(lake.rejections(), "stage", "ranking", "raw_value", "reason") == [
        ("silver", 2, "Agotado", "no_digits")
    ]

    run_silver(make_dataframe(spark, BRONZE, valid_snapshot), lake)
    assert (lake.silver.read().count(), lake.rejections().count()) == (2, 0)


def test_gold_rerun_removes_stale_dimension_and_fact_rows(spark, lake):
    run_gold(
        make_dataframe(
            spark,
            SILVER,
            [silver_card(1, "A"), silver_card(2, "B", autor="Eva", editorial="Norte")],
        ),
        lake,
    )
    results = run_gold(
        make_dataframe(
            spark, SILVER, [silver_card(1, "A"), silver_card(run_id="never")]
        ),
        lake,
    )

    assert list(results) == ["dim_editorial", "dim_autor", "dim_libro", "fact_ranking"]
    assert [pq.read_table(result.path).num_rows for result in results.values()] == [
        1,
        1,
        1,
        1,
    ]
    assert rows(lake.rejections(), "stage", "run_id", "reason") == [
        ("gold", "never", "bad_time")
    ]


def test_reads_only_requested_runs_and_fails_on_missing_runs(spark, lake):
    run_ids = (RUN, LATER_RUN, NEXT_DAY_RUN)
    run_bronze(
        make_dataframe(
            spark, PAGE_SNAPSHOTS, [page("A", run_id=run_id) for run_id in run_ids]
        ),
        lake,
    )

    with pytest.raises(MissingRunsError, match="20200101_000000"):
        run_silver(lake.bronze.read(), lake, runs=[RUN, "20200101_000000"])
    assert not parquet_file_mtimes(lake.silver.path)

    # Corrupt the next day's file to verify partition pruning: the job fails if it opens the file.
    [next_day_file] = parquet_file_mtimes(f"{lake.bronze.path}/{NEXT_DAY_FOLDER}")
    next_day_file.write_bytes(b"not parquet")
    run_silver(spark.read.schema(BRONZE).parquet(lake.bronze.path), lake, runs=[RUN])
    assert rows(lake.silver.read(), "run_id") == [(RUN,)]


def test_sharded_lake_rewrites_one_shard_and_persists_shard_count(spark, tmp_path):
    root = str(tmp_path / "lake")
    load_silver(
        make_dataframe(spark, SILVER, [silver_card(list_id=n) for n in range(20)]),
        Lake(spark, root, shards=4),
    )
    mtimes_before = parquet_file_mtimes(f"{root}/silver")
    lake = Lake(spark, root)

    load_silver(make_dataframe(spark, SILVER, [silver_card(1, "new", list_id=3)]), lake)

    assert (
        len(mtimes_before) == 4
        and len(mtimes_before.items() - parquet_file_mtimes(f"{root}/silver").items())
        == 1
    )
    assert rows(lake.silver.read(), "list_id", "id_producto") == [
        (n, "new" if n == 3 else "P1") for n in range(20)
    ]
    with pytest.raises(ValueError, match="has 4 shards"):
        Lake(spark, root, shards=2)
