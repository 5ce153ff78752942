"""Tests for importing saved .html files and legacy lakes with one file per run."""

import pytest
from shelfwatch.runtime import shuffle_partition_count
from shelfwatch.schemas import BRONZE, schema
from shelfwatch.sources import run_files
from tests.builders import DAY_FOLDER, RUN, bronze_card, write_parquet
from tests.compare import rows


def drop_fields(source_schema, *names):
    return schema(*(field for field in source_schema if field.name not in names))


def test_many_small_run_files_are_compacted_by_few_tasks(spark, tmp_path):
    file_schema = drop_fields(BRONZE, "list_id", "run_id")
    for list_id in range(1500):
        write_parquet(
            tmp_path / str(list_id) / DAY_FOLDER / f"data_{RUN}.parquet",
            file_schema,
            [bronze_card()],
        )

    cards_df = run_files.compact_run_files(spark, str(tmp_path), BRONZE)

    assert rows(cards_df, "list_id", "run_id") == [
        (list_id, RUN) for list_id in range(1500)
    ]
    assert len(cards_df.inputFiles()) <= shuffle_partition_count(spark)


@pytest.mark.parametrize("arrow_reaches_it", [True, False])
def test_compacted_run_files_match_direct_spark_read(
    spark, tmp_path, monkeypatch, arrow_reaches_it
):
    monkeypatch.setattr(run_files, "_is_arrow_folder", lambda uri: arrow_reaches_it)
    file_schema = drop_fields(BRONZE, "list_id", "run_id", "precio_antes")
    for subdir in (f"7/{DAY_FOLDER}", "año 50%", "_temporary", ".trash", ""):
        for filename in (f"data_{RUN}.parquet", "data_a b.parquet", "other.parquet"):
            write_parquet(tmp_path / subdir / filename, file_schema, [bronze_card()])
    write_parquet(
        tmp_path / "data_long.parquet",
        BRONZE,
        map(bronze_card, range(run_files.ROWS_PER_BATCH + 1)),
    )
    write_parquet(tmp_path / "data_no_rows.parquet", file_schema, [])
    (tmp_path / "data_no_bytes.parquet").touch()

    expected_df = run_files.read_run_files(spark, str(tmp_path), BRONZE, 3)
    assert rows(run_files.compact_run_files(spark, str(tmp_path), BRONZE, 3)) == rows(
        expected_df
    )
