"""Partitioned table tests: output file counts and recovery from failed or interrupted writes."""

from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from shelfwatch.schemas import LONG, schema
from shelfwatch.sources.partitioned import PartitionedTable
from tests.builders import parquet_file_mtimes, fail_one_move, write_parquet
from tests.compare import rows

COLUMNS = schema(id=LONG)


@pytest.fixture
def table(spark, tmp_path):
    return PartitionedTable(
        spark, str(tmp_path / "table"), COLUMNS, {"hot": col("id") >= 10}
    )


def test_write_task_count_scales_with_partition_size(spark, table):
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "200k")
    try:
        table.overwrite(spark.range(0, 500_000, numPartitions=8))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len(parquet_file_mtimes(f"{table.path}/hot=true")) >= 4
    assert len(parquet_file_mtimes(f"{table.path}/hot=false")) == 1


def test_inserts_add_only_new_keys_and_compact_into_one_file(spark, table):
    for end in (2, 4, 4):
        table.insert(spark.range(end), ["id"])
    assert len(parquet_file_mtimes(table.path)) == 2
    table.compact()
    assert len(parquet_file_mtimes(table.path)) == 1 and rows(table.read(), "id") == [
        (0,),
        (1,),
        (2,),
        (3,),
    ]


def test_replace_rewrites_only_partitions_with_matching_keys(spark, table):
    table.overwrite(spark.range(9, 11))
    mtimes_before = parquet_file_mtimes(table.path)
    updates_df = spark.range(9, 12, step=2)

    table.replace(updates_df, updates_df)

    assert [
        file.parent.name
        for file in mtimes_before.keys() & parquet_file_mtimes(table.path).keys()
    ] == ["hot=true"]
    assert rows(table.read(), "id") == [(9,), (10,), (11,)]


def test_insert_does_not_commit_temporary_files_from_killed_insert(spark, table):
    orphaned_file = Path(
        table.path,
        "_temporary/0/task_202603070000_0001_m_000000/hot=false/part-0.parquet",
    )
    write_parquet(orphaned_file, COLUMNS, [{"id": 0}])
    table.insert(spark.range(1), ["id"])
    assert rows(table.read(), "id") == [(0,)]


def test_failed_write_leaves_table_unchanged(spark, table):
    table.overwrite(spark.range(20))
    mtimes_before = parquet_file_mtimes(table.path)
    failing_df = spark.range(20).filter(assert_true(col("id") < 15).isNull())
    with pytest.raises(Exception, match="is not true"):
        table.replace(failing_df, spark.range(20))
    assert parquet_file_mtimes(table.path) == mtimes_before


def test_emptied_partition_is_soft_deleted(spark, table):
    table.overwrite(spark.range(9, 11))
    table.withdraw(spark.range(10, 11), ["hot=false", "hot=true"])
    assert rows(table.read(), "id") == [(9,)]
    assert len(parquet_file_mtimes(f"{table.path}/_withdrawn")) == 1


@pytest.mark.parametrize("moves_done", range(5))
def test_next_write_completes_overwrite_interrupted_at_any_move(
    spark, table, monkeypatch, moves_done
):
    table.overwrite(spark.range(8, 11))
    write_parquet(
        Path(table.path, "_swaps/unfinished/new/hot=false/part-0.parquet"),
        COLUMNS,
        [{"id": 7}],
    )
    fail_one_move(monkeypatch, table, moves_done)
    with pytest.raises(OSError, match="refused the move"):
        table.overwrite(spark.range(9, 12))

    table.replace(spark.range(2, 4), spark.range(2, 4))

    assert rows(table.read(), "id") == [(2,), (3,), (9,), (10,), (11,)]


def test_recover_completes_interrupted_withdraw(spark, table, monkeypatch):
    table.overwrite(spark.range(9, 11))
    fail_one_move(monkeypatch, table, 0)
    with pytest.raises(OSError, match="refused the move"):
        table.withdraw(spark.range(10, 11), ["hot=true"])
    table.recover()
    assert rows(table.read(), "id") == [(9,)]
