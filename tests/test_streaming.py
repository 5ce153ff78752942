"""Tests for the streaming jobs. Each input batch is processed by a new query, so every batch follows a restart."""

from datetime import date, datetime, timedelta

import pytest

from shelfwatch.operators.star import join_star
from shelfwatch.schemas import (
    BRONZE,
    PAGE_SNAPSHOTS,
    RANKING_LISTS,
    RUN_REQUESTS,
    SILVER,
)
from shelfwatch.streaming.arrivals import read_file_stream
from shelfwatch.streaming.fetches import FailureWindows, RequestFetchJoin
from shelfwatch.streaming.layers import stream_bronze_cards, stream_pages
from shelfwatch.streaming.serving import CurrentCharts, PriceRecords
from tests.builders import (
    LATER_RUN,
    NEXT_DAY_RUN,
    RUN,
    bronze_card,
    card_html,
    fail_after_writing,
    parquet_file_mtimes,
    make_dataframe,
    page,
    request,
    silver_card,
    write_parquet,
)
from tests.compare import rows

MIDNIGHT = datetime(2026, 3, 7)


class FileStreamSource:
    def __init__(self, spark, folder, columns):
        folder.mkdir()
        self.folder, self.columns = folder, columns
        self.stream = read_file_stream(spark, str(folder), columns)

    def deliver(self, *records):
        write_parquet(
            self.folder / f"{len(parquet_file_mtimes(self.folder))}.parquet",
            self.columns,
            records,
        )
        return self.stream


def at(minutes, microseconds=0):
    return MIDNIGHT + timedelta(minutes=minutes, microseconds=microseconds)


def test_out_of_order_pages_resolve_to_latest_successful_attempt_per_snapshot(
    spark, lake, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", PAGE_SNAPSHOTS)
    checkpoint_dir = str(tmp_path / "progress")
    first_batch = [
        page("old", "older"),
        page("kept", list_id=2, attempt=2),
        page("gone", run_id=NEXT_DAY_RUN),
    ]
    stream_pages(source.deliver(*first_batch), lake, checkpoint_dir).awaitTermination()
    second_batch = [
        page("new", attempt=2),
        page("lower", list_id=2),
        page("failed", list_id=2, attempt=3, status=500),
        page(
            run_id=NEXT_DAY_RUN, attempt=2, html=card_html("sold out", price="Agotado")
        ),
    ]
    stream_pages(source.deliver(*second_batch), lake, checkpoint_dir).awaitTermination()

    assert rows(lake.bronze.read(), "id_producto") == [
        ("kept",),
        ("new",),
        ("sold out",),
    ]
    assert rows(join_star(lake.star()), "list_id", "id_libro") == [
        (1, "new"),
        (2, "kept"),
    ]
    assert [table.read().count() for table in (lake.silver, *lake.gold.values())] == [
        2
    ] * 5
    assert rows(lake.rejections(), "stage", "reason") == [
        ("bronze", "http_status"),
        ("silver", "no_digits"),
    ]

    mtimes_before = parquet_file_mtimes(lake.folder.path)
    stream_pages(source.stream, lake, checkpoint_dir).awaitTermination()
    assert parquet_file_mtimes(lake.folder.path) == mtimes_before


def test_replayed_batch_reaches_gold_and_duplicate_pages_rewrite_no_files(
    spark, lake, tmp_path, monkeypatch
):
    source = FileStreamSource(spark, tmp_path / "in", PAGE_SNAPSHOTS)
    checkpoint_dir = str(tmp_path / "progress")
    pages = [page("A"), page("B", list_id=2), page(list_id=3, status=500)]
    fail_after_writing(monkeypatch, lake.bronze, times=1)
    with pytest.raises(Exception, match="storage went away"):
        stream_pages(source.deliver(*pages), lake, checkpoint_dir).awaitTermination()
    stream_pages(source.stream, lake, checkpoint_dir).awaitTermination()
    assert rows(join_star(lake.star()), "id_libro") == [("A",), ("B",)]

    mtimes_before = parquet_file_mtimes(lake.folder.path)
    stream_pages(source.deliver(*pages[1:]), lake, checkpoint_dir).awaitTermination()
    assert parquet_file_mtimes(lake.folder.path) == mtimes_before


def test_invalid_card_rejects_its_snapshot_regardless_of_arrival_order(
    spark, lake, tmp_path
):
    source = FileStreamSource(spark, tmp_path / "in", BRONZE)
    checkpoint_dir = str(tmp_path / "progress")
    batches = [
        [
            bronze_card(1),
            bronze_card(1),
            bronze_card(1, list_id=2),
            bronze_card(1, list_id=3, precio_final=""),
        ],
        [
            bronze_card(1),
            bronze_card(2),
            bronze_card(2, list_id=2, fecha_ingesta="hoy"),
            bronze_card(2, list_id=3),
        ],
    ]
    for batch in [*batches, batches[0]]:
        stream_bronze_cards(
            source.deliver(*batch), lake, checkpoint_dir
        ).awaitTermination()
    assert rows(lake.silver.read(), "list_id", "ranking") == [(1, 1), (1, 2)]
    assert rows(lake.rejections(), "list_id", "reason") == [
        (2, "bad_date"),
        (3, "no_digits"),
    ]


def test_current_chart_uses_latest_run_per_list(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path / "in", SILVER)
    job = CurrentCharts(spark, str(tmp_path / "job"))
    batches = [
        [
            silver_card(1, "old"),
            silver_card(2, "older"),
            silver_card(1, "ended", list_id=2),
        ],
        [silver_card(3, "A", run_id=LATER_RUN)],
        [
            silver_card(1, "A", run_id=LATER_RUN),
            silver_card(2, "B", run_id=LATER_RUN),
            silver_card(3, "late"),
        ],
    ]
    for batch in batches:
        job.follow(source.deliver(*batch)).awaitTermination()
    assert rows(job.read(), "list_id", "id_producto", "ranking") == [
        (1, "A", 1),
        (1, "B", 2),
        (2, "ended", 1),
    ]


def test_current_charts_rewrite_only_changed_shards(spark, tmp_path):
    job = CurrentCharts(spark, str(tmp_path / "job"))
    current_cards = [
        silver_card(2, list_id=list_id, run_id=LATER_RUN) for list_id in range(30)
    ]
    job.add(make_dataframe(spark, SILVER, current_cards))
    mtimes_before = parquet_file_mtimes(job.root)

    noop_cards = [
        *current_cards,
        *(card | {"run_id": RUN} for card in current_cards),
        *(card | {"ranking": 3} for card in current_cards),
    ]
    job.add(make_dataframe(spark, SILVER, noop_cards))
    assert parquet_file_mtimes(job.root) == mtimes_before

    job.add(
        make_dataframe(spark, SILVER, [*noop_cards, silver_card(1, run_id=LATER_RUN)])
    )
    assert (
        len(mtimes_before)
        > 1
        == len(mtimes_before.keys() - parquet_file_mtimes(job.root).keys())
    )
    assert rows(job.read(), "list_id", "ranking") == [
        (list_id, 1 if list_id == 1 else 2) for list_id in range(30)
    ]


def test_price_records_recover_from_failed_batch(spark, tmp_path, monkeypatch):
    source = FileStreamSource(spark, tmp_path / "in", SILVER)
    job = PriceRecords(spark, str(tmp_path / "job"))
    first_batch = [
        silver_card(1, "A", run_id=LATER_RUN, precio_final=900),
        silver_card(2, "B", precio_final=500),
    ]
    job.follow(source.deliver(*first_batch)).awaitTermination()

    late_batch = [
        silver_card(1, "A", list_id=4, precio_final=700),
        silver_card(3, "B", run_id=LATER_RUN, precio_final=0),
    ]
    fail_after_writing(monkeypatch, job.table, times=1)
    with pytest.raises(Exception, match="storage went away"):
        job.follow(source.deliver(*late_batch)).awaitTermination()
    job.follow(source.stream).awaitTermination()

    assert rows(job.read()) == [
        ("A", 700, date(2026, 3, 7), 4, 900, LATER_RUN, False),
        ("B", 500, date(2026, 3, 7), 1, 500, RUN, True),
    ]
    assert rows(job.changes(from_batch=1), "id_producto") == [("A",)]

    mtimes_before = parquet_file_mtimes(job.root)
    job.follow(
        source.deliver(*first_batch, silver_card(5, "A", precio_final=800))
    ).awaitTermination()
    assert parquet_file_mtimes(job.root) == mtimes_before
    assert not [path for path in job.read().inputFiles() if "batch=" in path]


def test_late_fetches_update_windows_across_midnight(spark, tmp_path):
    lists_df = make_dataframe(spark, RANKING_LISTS, [{"list_id": 1, "store": "norte"}])
    source = FileStreamSource(spark, tmp_path / "in", PAGE_SNAPSHOTS)
    job = FailureWindows(spark, str(tmp_path / "job"), lists_df)
    after_midnight = page(fetched_at=at(15), status=None)
    before_midnight = page(attempt=2, fetched_at=at(0, -1), status=503)
    for batch in (
        [after_midnight, after_midnight],
        [before_midnight],
        [after_midnight],
    ):
        job.follow(source.deliver(*batch)).awaitTermination()
    assert rows(job.read()) == [
        ("norte", at(window_start), fetch_count, fetch_count, fetch_count == 2)
        for window_start, fetch_count in [
            (-60, 1),
            (-45, 1),
            (-30, 2),
            (-15, 2),
            (0, 1),
            (15, 1),
        ]
    ]


def test_requests_join_fetches_regardless_of_arrival_order(spark, tmp_path):
    request_source = FileStreamSource(spark, tmp_path / "asked", RUN_REQUESTS)
    page_source = FileStreamSource(spark, tmp_path / "in", PAGE_SNAPSHOTS)
    job = RequestFetchJoin(spark, str(tmp_path / "job"))
    job.follow(
        request_source.deliver(
            request(1),
            request(2, run_id=None),
            request(3, "gold"),
            request(4, requested_at=at(0, -1)),
        ),
        page_source.deliver(
            page(attempt=3, fetched_at=at(30)),
            page(attempt=1, fetched_at=at(1), status=500),
        ),
    ).awaitTermination()
    assert rows(job.read()) == [
        (1, True, 3, 1_800_000),
        (2, False, None, None),
        (4, False, None, None),
    ]

    job.follow(
        request_source.stream,
        page_source.deliver(page(attempt=2, fetched_at=at(2, 999))),
    ).awaitTermination()
    job.follow(
        request_source.deliver(request(5, requested_at=at(30))), page_source.stream
    ).awaitTermination()
    assert rows(job.read()) == [
        (1, True, 2, 120_000),
        (2, False, None, None),
        (4, True, 2, 120_001),
        (5, True, 3, 0),
    ]

    mtimes_before = parquet_file_mtimes(job.table.path)
    noop_streams = request_source.deliver(
        request(1), request(2, run_id=None)
    ), page_source.deliver(page(attempt=9, fetched_at=at(40)))
    job.follow(*noop_streams).awaitTermination()
    assert parquet_file_mtimes(job.table.path) == mtimes_before

    job.follow(
        request_source.deliver(request(6), request(7, run_id=None)), page_source.stream
    ).awaitTermination()
    assert (
        mtimes_before.items() < parquet_file_mtimes(job.table.path).items()
        and job.read().count() == 6
    )
