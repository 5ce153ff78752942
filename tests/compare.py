"""Compare Spark results against DuckDB results and plain Python rows."""

import math
from collections.abc import Iterable

import duckdb
from pyspark.sql import DataFrame

from shelfwatch.schemas import INPUT_TABLES
from shelfwatch.sql import KEY_COLUMNS, expand

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for name in INPUT_TABLES:
        connection.sql(
            f"CREATE VIEW {name} AS SELECT * FROM '{data_dir}/{name}.parquet'"
        )
    return connection


def sql_rows(data_dir: str, query: str) -> list[tuple]:
    with connect(data_dir) as connection:
        return connection.sql(expand(query)).fetchall()


def rows(frame: DataFrame, *columns: str) -> list[tuple]:
    """Collect a DataFrame, or the given columns, as sorted tuples."""
    return _sort_rows((frame.select(*columns) if columns else frame).collect())


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = _sort_rows(actual)
    expected = _sort_rows(expected)
    for got, wanted in zip(actual, expected):
        assert (
            got == wanted
            or len(got) == len(wanted)
            and all(map(_is_close, got, wanted))
        ), f"{got} != {wanted}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(frame: DataFrame, data_dir: str, query: str) -> None:
    """Assert that column names, order, types and rows match the SQL result. Surrogate keys must map one-to-one."""
    with connect(data_dir) as connection:
        expected = connection.sql(expand(query))
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert frame.dtypes == list(
            zip(expected.columns, types)
        ), f"{frame.dtypes} != {expected.columns} {types}"
        key_indices = [i for i, name in enumerate(frame.columns) if name in KEY_COLUMNS]
        assert_same_rows(
            _normalise_keys(frame.collect(), key_indices),
            _normalise_keys(expected.fetchall(), key_indices),
        )


def _normalise_keys(records: list[tuple], key_indices: list[int]) -> list[tuple]:
    """Move the key columns to the end and renumber their values by first appearance, preserving nulls."""
    if not key_indices:
        return records
    reordered = _sort_rows(
        [
            *(v for i, v in enumerate(row) if i not in key_indices),
            *(row[i] for i in key_indices),
        ]
        for row in records
    )
    key_ids = {None: None}
    return [
        (
            *row[: -len(key_indices)],
            *(key_ids.setdefault(k, len(key_ids)) for k in row[-len(key_indices) :]),
        )
        for row in reordered
    ]


def _sort_rows(records: Iterable[tuple]) -> list[tuple]:
    def sort_key(row: tuple) -> list[tuple]:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(map(tuple, records), key=sort_key)


def _is_close(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-12)
    return got == wanted
