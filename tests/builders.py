"""Test data builders. All stores, books, people and pages are fictional."""

from collections.abc import Iterable
from datetime import date, datetime
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfwatch.schemas import INPUT_TABLES
from shelfwatch.sources.files import Folder

RUN = "20260307_000000"
LATER_RUN = "20260307_153000"
NEXT_DAY_RUN = "20260308_000000"
DAY_FOLDER = "year=2026/month=03/day=07"
NEXT_DAY_FOLDER = "year=2026/month=03/day=08"


def card_html(
    product="P1",
    price="9990",
    title="Río Claro",
    author="Ana Pérez",
    metas="Sur, 2020",
    extra="",
):
    return (
        f'<div class="box-producto" data-id_producto="{product}" data-precio="{price}">'
        f'<a href="/p/{product}"><h3 class="nombre">{title}</h3></a>'
        f'<div class="autor">{author}</div><div class="metas">{metas}</div>{extra}</div>'
    )


def page(*products: str, **values) -> dict:
    return {
        "list_id": 1,
        "run_id": RUN,
        "attempt": 1,
        "fetched_at": datetime(2026, 3, 7, 0, 5),
        "url": "https://shop.example/top",
        "status": 200,
        "html": f"<html><body>{''.join(map(card_html, products))}</body></html>",
    } | values


def bronze_card(ranking: int = 1, product: str = "P1", **values) -> dict:
    return {
        "list_id": 1,
        "run_id": RUN,
        "ranking": ranking,
        "id_producto": product,
        "titulo": "Río Claro",
        "autor": "Ana Pérez",
        "metadatos": "Sur, 2020",
        "porcentaje_descuento": None,
        "precio_final": "9990",
        "precio_antes": None,
        "fecha_ingesta": "2026-03-07",
    } | values


def silver_card(ranking: int = 1, product: str = "P1", **values) -> dict:
    return {
        "list_id": 1,
        "run_id": RUN,
        "ranking": ranking,
        "id_producto": product,
        "titulo": "Río Claro",
        "autor": "Ana Pérez",
        "editorial": "Sur",
        "anio": 2020,
        "edicion": "n/a",
        "estado": None,
        "tipo_libro": "n/a",
        "precio_final": 9990,
        "porcentaje_descuento": 0,
        "precio_antes": 0,
        "fecha_ingesta": date(2026, 3, 7),
    } | values


def request(request_id: int, stage: str = "bronze", **values) -> dict:
    defaults = {"list_id": 1, "run_id": RUN, "requested_at": datetime(2026, 3, 7)}
    return {"request_id": request_id, "stage": stage} | defaults | values


def make_dataframe(
    spark: SparkSession, schema: StructType, records: Iterable[dict]
) -> DataFrame:
    return spark.createDataFrame(_arrow(schema, records), schema)


def write_parquet(path: Path, schema: StructType, records: Iterable[dict]) -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow(schema, records), path)
    return str(path)


def write_tables(folder: Path, **tables: Iterable[dict]) -> str:
    """Write all input tables to `folder`. Tables not provided are written empty."""
    for name, schema in INPUT_TABLES.items():
        write_parquet(folder / f"{name}.parquet", schema, tables.get(name, ()))
    return str(folder)


def read_records(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parquet_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of each Parquet file visible to readers, for detecting rewrites."""
    files = Path(folder).rglob("*.parquet")
    visible = (
        path
        for path in files
        if not any(part[0] == "_" for part in path.relative_to(folder).parts)
    )
    return {path: path.stat().st_mtime_ns for path in visible}


def fail_one_move(monkeypatch, table, fail_after):
    """Make one directory move within a table fail after `fail_after` successful moves."""
    original_move, call_counter = Folder.move, count()

    def flaky_move(folder, source, target):
        if folder.path == table.path and next(call_counter) == fail_after:
            raise OSError("storage refused the move")
        original_move(folder, source, target)

    monkeypatch.setattr(Folder, "move", flaky_move)


def fail_after_writing(monkeypatch, table, times):
    """Simulate a job crash by raising after each of the table's next `times` overwrites completes."""
    original_overwrite = table.overwrite
    failures = iter(range(times))

    def overwrite_then_fail(*args):
        original_overwrite(*args)
        if next(failures, None) is not None:
            raise OSError("storage went away")

    monkeypatch.setattr(table, "overwrite", overwrite_then_fail)


def _arrow(schema: StructType, records: Iterable[dict]) -> pa.Table:
    return pa.Table.from_pylist(list(records), to_arrow_schema(schema))
