"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from shelfwatch import cli
from shelfwatch.queries import all_queries
from shelfwatch.schemas import BRONZE, INPUT_TABLES, PAGE_SNAPSHOTS, SILVER
from tests.builders import (
    DAY_FOLDER,
    LATER_RUN,
    NEXT_DAY_RUN,
    RUN,
    bronze_card,
    parquet_file_mtimes,
    page,
    request,
    silver_card,
    write_parquet,
    write_tables,
)


@pytest.fixture
def run(spark, monkeypatch, capsys):
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        cli.main([str(arg) for arg in args])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def pages(tmp_path):
    return write_parquet(
        tmp_path / "in" / "1.parquet",
        PAGE_SNAPSHOTS,
        [page("A"), page("B", run_id=NEXT_DAY_RUN)],
    )


def read_book_ids(path):
    return sorted(pq.read_table(path)["id_libro"].to_pylist())


def test_each_stage_reads_previous_stage_output_path(run, pages, tmp_path):
    lake = tmp_path / "lake"
    bronze = json.loads(run("bronze", pages, lake))
    silver = json.loads(run("silver", bronze["path"], lake, "--runs", RUN))
    gold = json.loads(run("gold", silver["path"], lake))
    assert silver["folders"] == [f"{lake}/silver/{DAY_FOLDER}"]
    assert read_book_ids(gold["fact_ranking"]["path"]) == ["A"]


def test_reload_after_daily_job_updates_gold(run, pages, tmp_path):
    gold = json.loads(run("daily", pages, tmp_path / "lake", "--shards", 2))
    run(
        "reload",
        write_parquet(tmp_path / "redone.parquet", SILVER, [silver_card(1, "C")]),
        tmp_path / "lake",
    )
    assert read_book_ids(gold["dim_libro"]) == ["B", "C"]


def test_missing_run_exits_with_error_message(run, pages, tmp_path):
    with pytest.raises(SystemExit, match="no rows of these runs: 20200101_000000"):
        run("daily", pages, tmp_path / "lake", "--runs", "20200101_000000")


def test_strict_job_fails_on_layout_change_until_selector_is_updated(run, tmp_path):
    redesigned_page = page(html=page("A")["html"].replace("nombre", "heading"))
    args = [
        "daily",
        write_parquet(tmp_path / "p.parquet", PAGE_SNAPSHOTS, [redesigned_page]),
        tmp_path / "lake",
    ]
    with pytest.raises(SystemExit, match="did not reach Gold: 1"):
        run(*args, "--strict")

    (tmp_path / "layout.json").write_text('{"fields": {"titulo": "h3.heading"}}')
    gold = json.loads(run(*args, "--strict", "--layout", tmp_path / "layout.json"))
    assert read_book_ids(gold["dim_libro"]) == ["A"]


def test_compaction_merges_imported_files(run, tmp_path):
    lake = tmp_path / "lake"
    null_list_id = {"list_id": None}
    write_parquet(
        tmp_path / "bronze" / f"data_{RUN}.parquet",
        BRONZE,
        [bronze_card() | null_list_id],
    )
    write_parquet(
        tmp_path / "silver" / f"data_{LATER_RUN}.parquet",
        SILVER,
        [silver_card() | null_list_id],
    )
    (tmp_path / f"9_{RUN}.html").write_text(page("A")["html"], encoding="utf-8")
    run("import-html", tmp_path, lake)
    run("import-bronze", tmp_path / "bronze", lake, "--list-id", 7)
    run("import-silver", tmp_path / "silver", lake, "--list-id", 8)
    assert [
        len(parquet_file_mtimes(lake / layer)) for layer in ("bronze", "silver", "gold")
    ] == [2, 2, 4]

    run("compact", lake, "--folders", "year=2026/month=03")

    files = [
        *parquet_file_mtimes(lake / "bronze"),
        *parquet_file_mtimes(lake / "silver"),
    ]
    assert [pq.ParquetFile(file).read()["list_id"].to_pylist() for file in files] == [
        [7, 9],
        [7, 8],
    ]


@pytest.mark.parametrize(
    ("stage", "columns", "good", "bad", "table"),
    [
        ("bronze", PAGE_SNAPSHOTS, page("A"), page(list_id=2, status=503), "bronze"),
        (
            "silver",
            BRONZE,
            bronze_card(),
            bronze_card(list_id=2, precio_final="Agotado"),
            "silver",
        ),
        (
            "gold",
            SILVER,
            silver_card(),
            silver_card(list_id=2, run_id="draft"),
            "gold/fact_ranking",
        ),
    ],
)
def test_strict_stage_writes_valid_snapshots_before_failing(
    run, tmp_path, stage, columns, good, bad, table
):
    with pytest.raises(SystemExit, match="Refused snapshots: 1"):
        run(
            stage,
            write_parquet(tmp_path / "both.parquet", columns, [good, bad]),
            tmp_path / "lake",
            "--strict",
        )
    assert pq.read_table(tmp_path / "lake" / table)["list_id"].to_pylist() == [1]
    run(
        stage,
        write_parquet(tmp_path / "good.parquet", columns, [good]),
        tmp_path / "lake",
        "--strict",
    )


def test_reprocessed_run_passes_gold_audit(run, pages, tmp_path):
    run("bronze", pages, tmp_path / "lake")
    requests_path = write_parquet(
        tmp_path / "asked.parquet", INPUT_TABLES["run_requests"], [request(1, "silver")]
    )
    assert read_book_ids(
        json.loads(run("rework", requests_path, tmp_path / "lake", "--strict"))[
            "dim_libro"
        ]["path"]
    ) == ["A"]
    assert run("audit-gold", tmp_path / "lake").count("current") == 4


def test_requests_are_processed_from_tables_directory(run, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables",
        run_requests=[request(1, "silver")],
        bronze_cards=[bronze_card()],
    )
    assert f"silver/{DAY_FOLDER}" in run("requests", tables_dir, tmp_path / "lake")


def test_queries_are_listed_and_run_by_name(run, small_dir, tmp_path):
    assert [line.split()[0] for line in run("queries").splitlines()] == list(
        all_queries()
    )
    run("query", "fetch_health_daily", small_dir, "--output", tmp_path / "health")
    assert pq.read_table(tmp_path / "health").num_rows > 0


@pytest.mark.parametrize(
    ("command", "inputs", "table"),
    [
        ("catalog", ["silver_cards"], "books"),
        ("book-versions", ["silver_cards"], ""),
        ("chart-fact", ["silver_cards", "ranking_lists"], ""),
        ("stream-pages", ["page_snapshots"], "gold/fact_ranking"),
        ("stream-bronze", ["bronze_cards"], "silver"),
        ("stream-charts", ["silver_cards"], "charts"),
        ("stream-prices", ["silver_cards"], "prices"),
        ("stream-failures", ["page_snapshots", "ranking_lists"], "fetches"),
        ("stream-answers", ["run_requests", "page_snapshots"], "requests"),
    ],
)
def test_command_writes_single_input_row_to_output_table(
    run, tmp_path, command, inputs, table
):
    sample_rows = {
        "page_snapshots": page("A"),
        "bronze_cards": bronze_card(),
        "silver_cards": silver_card(),
        "run_requests": request(1),
        "ranking_lists": {"list_id": 1, "store": "norte"},
    }
    for name in inputs:
        write_parquet(
            tmp_path / name / "1.parquet", INPUT_TABLES[name], [sample_rows[name]]
        )
    run(command, *(tmp_path / name for name in inputs), tmp_path / "out")
    assert pq.read_table(tmp_path / "out" / table).num_rows == 1
